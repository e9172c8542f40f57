-- with: title, films, film_dates, actresses
SELECT 'rating_by_type' AS view_name, (SELECT count(*) FROM (SELECT titleType, avg(averageRating) AS averageRating FROM title WHERE startYear > 1990 GROUP BY titleType)) AS row_count
UNION ALL SELECT 'rating_by_region' AS view_name, (SELECT count(*) FROM (SELECT a.region, avg(t.averageRating) AS averageRating
FROM title_akas a JOIN title t ON a.titleId = t.tconst
WHERE a.region IS NOT NULL AND a.region <> '\N'
GROUP BY a.region)) AS row_count
UNION ALL SELECT 'rating_over_time' AS view_name, (SELECT count(*) FROM (SELECT f.Numerical_Date, f.Release_Date, t.averageRating, t.numVotes
FROM film_dates f JOIN title t ON f.Title = t.primaryTitle
WHERE f.Numerical_Date IS NOT NULL AND t.averageRating IS NOT NULL)) AS row_count
UNION ALL SELECT 'rating_by_actress' AS view_name, (SELECT count(*) FROM (SELECT a.firstName, a.lastName, p.primaryTitle, p.averageRating, p.numVotes
FROM actresses a
JOIN (SELECT primaryTitle, avg(averageRating) AS averageRating, CAST(sum(numVotes) AS BIGINT) AS numVotes
      FROM title GROUP BY primaryTitle) p ON a.Debut_aslead_role = p.primaryTitle
WHERE p.averageRating IS NOT NULL
ORDER BY p.averageRating DESC)) AS row_count
UNION ALL SELECT 'rating_by_director' AS view_name, (SELECT count(*) FROM (SELECT f.Director, avg(t.averageRating) AS averageRating, count(*) AS numMovies
FROM film_dates f JOIN title t ON f.Title = t.primaryTitle
GROUP BY f.Director
HAVING count(*) >= 5
ORDER BY averageRating DESC NULLS LAST, f.Director NULLS FIRST
LIMIT 10)) AS row_count
UNION ALL SELECT 'rating_by_month' AS view_name, (SELECT count(*) FROM (SELECT f.Release_Month, avg(t.averageRating) AS averageRating, CAST(sum(t.numVotes) AS BIGINT) AS numVotes
FROM film_dates f JOIN title t ON f.Title = t.primaryTitle
WHERE f.Release_Month IS NOT NULL
GROUP BY f.Release_Month
ORDER BY f.Release_Month)) AS row_count
UNION ALL SELECT 'rating_by_genre' AS view_name, (SELECT count(*) FROM (SELECT g.genre, avg(t.averageRating) AS averageRating, CAST(sum(t.numVotes) AS BIGINT) AS numVotes
FROM (SELECT DISTINCT genre, sha1(genre) AS genre_id FROM (SELECT unnest(string_split(genres, ',')) AS genre FROM title)) g
JOIN (SELECT sha1(unnest(string_split(genres, ','))) AS genre_id, tconst FROM title) b ON g.genre_id = b.genre_id
JOIN title t ON b.tconst = t.tconst
GROUP BY g.genre
ORDER BY averageRating DESC NULLS LAST, g.genre)) AS row_count
