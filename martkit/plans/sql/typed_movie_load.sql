WITH films AS (
  SELECT Release_Month AS month, Year AS y, Release_Date AS d,
         list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'], Release_Month) AS m
  FROM bollywood_films),
wrong AS (
  SELECT 'title_basics' AS table_name, [startYear, endYear, runtimeMinutes] AS numbers, false AS other FROM title_basics
  UNION ALL SELECT 'title_crew', [], false FROM title_crew
  UNION ALL SELECT 'title_episode', [seasonNumber, episodeNumber], false FROM title_episode
  UNION ALL SELECT 'name_basics', [birthYear, deathYear], false FROM name_basics
  UNION ALL SELECT 'bollywood_films', [],
    coalesce(month <> '\N' AND coalesce(m, 0) = 0, false)
    OR coalesce(m > 0 AND y IS NOT NULL AND d IS NOT NULL AND TRY_CAST(concat_ws('-', lpad(CAST(y AS VARCHAR), 4, '0'), lpad(CAST(m AS VARCHAR), 2, '0'), CAST(d AS VARCHAR)) AS DATE) IS NULL, false)
  FROM films),
judged AS (
  SELECT table_name, other OR len(list_filter(numbers, lambda n: n <> '\N' AND (NOT regexp_full_match(n, '[0-9]+') OR TRY_CAST(n AS BIGINT) IS NULL))) > 0 AS bad
  FROM wrong)
SELECT table_name, count(*) FILTER (WHERE NOT bad) AS loaded, count(*) FILTER (WHERE bad) AS rejected FROM judged GROUP BY table_name
