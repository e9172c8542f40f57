-- with: title
SELECT CASE WHEN startYear > 0 THEN CAST(floor(startYear / 10) * 10 AS BIGINT) END AS decade,
       count(*) AS titles, count(averageRating) AS rated, avg(averageRating) AS averageRating,
       CAST(sum(numVotes) AS BIGINT) AS numVotes
FROM title GROUP BY 1 ORDER BY 1 NULLS FIRST
