-- with: actors
SELECT * FROM actors
