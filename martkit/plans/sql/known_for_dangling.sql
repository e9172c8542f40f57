WITH listed AS (
  SELECT nconst, unnest(string_split(knownForTitles, ',')) AS tconst
  FROM name_basics WHERE knownForTitles <> '\N'),
kept AS (SELECT * FROM listed WHERE tconst <> '')
SELECT nconst, count(*) AS listed,
       count(*) FILTER (WHERE tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)) AS dangling
FROM kept GROUP BY nconst HAVING dangling > 0 ORDER BY dangling DESC, nconst
