-- with: title
SELECT isAdult, avg(averageRating) AS averageRating, CAST(sum(numVotes) AS BIGINT) AS totalAttention
FROM title WHERE startYear > 2000 GROUP BY isAdult
