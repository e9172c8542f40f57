-- Variance of ratings within and between the values of each factor
WITH counting AS (
  SELECT uconst, tconst, rating FROM title_votes WHERE rating BETWEEN 1 AND 10
  QUALIFY row_number() OVER (PARTITION BY uconst, tconst ORDER BY voted_at DESC, rating DESC) = 1),
rated AS (SELECT tconst, titleType, genres, avg(rating) AS rating FROM title_basics JOIN counting USING (tconst) GROUP BY ALL),
listed AS (
  SELECT 'type' AS factor, titleType AS value, tconst FROM rated
  UNION SELECT 'genre', unnest(string_split(genres, ',')), tconst FROM rated
  UNION SELECT 'region', region, titleId FROM title_akas
  UNION SELECT 'director', unnest(string_split(directors, ',')), tconst FROM title_crew
  UNION SELECT 'cast', nconst, tconst FROM title_principals WHERE category IN ('actor', 'actress')
  UNION SELECT 'episodes', count(*)::VARCHAR, parentTconst FROM title_episode GROUP BY parentTconst),
pairs AS (SELECT factor, value, tconst, rating FROM listed JOIN rated USING (tconst) WHERE value <> '\N'),
spread AS (
  SELECT *, avg(rating) OVER (PARTITION BY factor) AS mean, avg(rating) OVER (PARTITION BY factor, value) AS own FROM pairs),
sums AS (
  SELECT factor, count(DISTINCT tconst) AS titles, count(DISTINCT value) AS g, count(*) AS n,
         sum((rating - own) ** 2) AS w, sum((rating - mean) ** 2) AS t, min(rating) = max(rating) AS equal
  FROM spread GROUP BY factor)
SELECT f.factor, coalesce(titles, 0) AS titles, coalesce(g, 0) AS value_count,
       CASE WHEN n > g AND NOT equal THEN 1 - (w / (n - g)) / (t / (n - 1)) END AS explained
FROM (VALUES ('type'), ('genre'), ('region'), ('director'), ('cast'), ('episodes')) f(factor) LEFT JOIN sums USING (factor)
