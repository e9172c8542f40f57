-- with: actors
SELECT count(*) AS rows, count(DISTINCT (firstName, lastName)) AS distinct_pairs FROM actors
