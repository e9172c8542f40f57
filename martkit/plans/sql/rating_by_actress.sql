-- with: title, actresses
SELECT a.firstName, a.lastName, p.primaryTitle, p.averageRating, p.numVotes
FROM actresses a
JOIN (SELECT primaryTitle, avg(averageRating) AS averageRating, CAST(sum(numVotes) AS BIGINT) AS numVotes
      FROM title GROUP BY primaryTitle) p ON a.Debut_aslead_role = p.primaryTitle
WHERE p.averageRating IS NOT NULL
ORDER BY p.averageRating DESC
