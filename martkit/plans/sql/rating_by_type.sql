-- with: title
SELECT titleType, avg(averageRating) AS averageRating FROM title WHERE startYear > 1990 GROUP BY titleType
