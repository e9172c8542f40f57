-- with: title, films, film_dates
SELECT f.Numerical_Date, f.Release_Date, t.averageRating, t.numVotes
FROM film_dates f JOIN title t ON f.Title = t.primaryTitle
WHERE f.Numerical_Date IS NOT NULL AND t.averageRating IS NOT NULL
