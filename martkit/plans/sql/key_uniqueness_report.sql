WITH k AS (
  SELECT 'title_basics' AS table_name, count(*) AS row_count, count(DISTINCT (tconst,)) AS distinct_keys FROM title_basics
  UNION ALL SELECT 'title_akas', count(*), count(DISTINCT (titleId, ordering)) FROM title_akas
  UNION ALL SELECT 'title_principals', count(*), count(DISTINCT (nconst, tconst)) FROM title_principals
  UNION ALL SELECT 'title_episode', count(*), count(DISTINCT (tconst, parentTconst)) FROM title_episode
  UNION ALL SELECT 'name_basics', count(*), count(DISTINCT (nconst,)) FROM name_basics
  UNION ALL SELECT 'bollywood_films', count(*), count(DISTINCT (Title, Director)) FROM bollywood_films
  UNION ALL SELECT 'bollywood_actors', count(*), count(DISTINCT (Name,)) FROM bollywood_actors
  UNION ALL SELECT 'bollywood_actress', count(*), count(DISTINCT (Name,)) FROM bollywood_actress)
SELECT table_name, row_count, distinct_keys, row_count = distinct_keys AS is_unique FROM k
