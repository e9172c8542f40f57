SELECT 'title_basics' AS table_name, count(*) AS row_count FROM title_basics
UNION ALL SELECT 'title_crew', count(*) FROM title_crew
UNION ALL SELECT 'title_ratings', count(*) FROM title_ratings
UNION ALL SELECT 'title_akas', count(*) FROM title_akas
UNION ALL SELECT 'title_episode', count(*) FROM title_episode
UNION ALL SELECT 'title_principals', count(*) FROM title_principals
UNION ALL SELECT 'name_basics', count(*) FROM name_basics
UNION ALL SELECT 'bollywood_films', count(*) FROM bollywood_films
UNION ALL SELECT 'bollywood_actors', count(*) FROM bollywood_actors
UNION ALL SELECT 'bollywood_actress', count(*) FROM bollywood_actress
