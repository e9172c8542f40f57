-- with: title
SELECT t.tconst, t.originalTitle, t.titleType, t.averageRating
FROM title t
JOIN (SELECT titleType, avg(averageRating) AS m FROM title WHERE averageRating IS NOT NULL GROUP BY titleType) g
  ON t.titleType = g.titleType
WHERE t.averageRating > g.m
ORDER BY t.titleType, t.tconst
