-- with: title, films, film_dates
SELECT f.Release_Month, avg(t.averageRating) AS averageRating, CAST(sum(t.numVotes) AS BIGINT) AS numVotes
FROM film_dates f JOIN title t ON f.Title = t.primaryTitle
WHERE f.Release_Month IS NOT NULL
GROUP BY f.Release_Month
ORDER BY f.Release_Month
