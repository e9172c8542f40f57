-- with: films, film_dates
SELECT * FROM film_dates
