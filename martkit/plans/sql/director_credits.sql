-- with: title
, links AS (
  SELECT DISTINCT t.tconst, d.nconst, t.averageRating
  FROM title t, unnest(string_split(t.directors, ',')) AS d(nconst)
  WHERE t.directors <> '\N' AND d.nconst <> ''),
per AS (SELECT nconst, count(*) AS titles, count(averageRating) AS rated, avg(averageRating) AS averageRating
        FROM links GROUP BY nconst ORDER BY titles DESC, nconst LIMIT 20)
SELECT p.nconst, n.primaryName, p.titles, p.rated, p.averageRating
FROM per p LEFT JOIN name_basics n ON p.nconst = n.nconst
ORDER BY p.titles DESC, p.nconst
