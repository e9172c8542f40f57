-- with: title, principals, films
SELECT 'title' AS table_name, (SELECT count(*) FROM title) AS row_count
UNION ALL SELECT 'name_basics', (SELECT count(*) FROM name_basics)
UNION ALL SELECT 'principals', (SELECT count(*) FROM principals WHERE nconst IN (SELECT nconst FROM name_basics) AND tconst IN (SELECT tconst FROM title))
UNION ALL SELECT 'episode', (SELECT count(*) FROM title_episode WHERE tconst IN (SELECT tconst FROM title) AND parentTconst IN (SELECT tconst FROM title))
UNION ALL SELECT 'title_akas', (SELECT count(*) FROM title_akas WHERE titleId IN (SELECT tconst FROM title))
UNION ALL SELECT 'bollywood', (SELECT count(*) FROM films)
UNION ALL SELECT 'bollywood_actors', (SELECT count(*) FROM bollywood_actors)
UNION ALL SELECT 'bollywood_actress', (SELECT count(*) FROM bollywood_actress WHERE Debut_aslead_role IN (SELECT Title FROM bollywood_films WHERE Title IS NOT NULL))
