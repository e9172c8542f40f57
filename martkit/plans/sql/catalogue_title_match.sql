-- The nearest movie by year among those with the film's simplified title
WITH simple AS (
  SELECT DISTINCT Title AS name FROM bollywood_films UNION SELECT primaryTitle FROM title_basics
  UNION SELECT originalTitle FROM title_basics UNION SELECT title FROM title_akas),
texts AS (
  SELECT name, trim(regexp_replace(strip_accents(replace(lower(name), 'ø', 'o')), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS text FROM simple),
movies AS (SELECT tconst, TRY_CAST(startYear AS BIGINT) AS start, primaryTitle, originalTitle FROM title_basics WHERE titleType = 'movie'),
names AS (
  SELECT tconst, start, primaryTitle AS name FROM movies UNION SELECT tconst, start, originalTitle FROM movies
  UNION SELECT m.tconst, m.start, a.title FROM movies m JOIN title_akas a ON a.titleId = m.tconst),
candidates AS (SELECT DISTINCT n.tconst, n.start, t.text FROM names n JOIN texts t USING (name) WHERE t.text <> ''),
pairs AS (
  SELECT f.Title, f.Year, c.tconst, abs(c.start - f.Year) AS year_gap, count(*) OVER film AS candidates,
         row_number() OVER (film ORDER BY CASE WHEN f.Year IS NULL THEN 0 WHEN c.start IS NULL THEN 1 ELSE 0 END,
                                          coalesce(abs(c.start - f.Year), 0), c.tconst) AS place
  FROM (SELECT DISTINCT Title, Year FROM bollywood_films) f JOIN texts t ON t.name = f.Title JOIN candidates c USING (text)
  WINDOW film AS (PARTITION BY f.Title, f.Year))
SELECT Title, Year, tconst, year_gap, candidates FROM pairs WHERE place = 1
