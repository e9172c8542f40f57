-- with: title, films, film_dates
SELECT f.Director, avg(t.averageRating) AS averageRating, count(*) AS numMovies
FROM film_dates f JOIN title t ON f.Title = t.primaryTitle
GROUP BY f.Director
HAVING count(*) >= 5
ORDER BY averageRating DESC NULLS LAST, f.Director NULLS FIRST
LIMIT 10
