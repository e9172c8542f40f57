SELECT 'title_basics' AS table_name, tconst AS key1, NULL AS key2, count(*) AS occurrences FROM title_basics GROUP BY tconst HAVING count(*) > 1
UNION ALL SELECT 'title_akas', titleId, CAST(ordering AS VARCHAR), count(*) FROM title_akas GROUP BY titleId, ordering HAVING count(*) > 1
UNION ALL SELECT 'title_principals', nconst, tconst, count(*) FROM title_principals GROUP BY nconst, tconst HAVING count(*) > 1
UNION ALL SELECT 'title_episode', tconst, parentTconst, count(*) FROM title_episode GROUP BY tconst, parentTconst HAVING count(*) > 1
UNION ALL SELECT 'name_basics', nconst, NULL, count(*) FROM name_basics GROUP BY nconst HAVING count(*) > 1
UNION ALL SELECT 'bollywood_films', Title, Director, count(*) FROM bollywood_films GROUP BY Title, Director HAVING count(*) > 1
UNION ALL SELECT 'bollywood_actors', Name, NULL, count(*) FROM bollywood_actors GROUP BY Name HAVING count(*) > 1
UNION ALL SELECT 'bollywood_actress', Name, NULL, count(*) FROM bollywood_actress GROUP BY Name HAVING count(*) > 1
