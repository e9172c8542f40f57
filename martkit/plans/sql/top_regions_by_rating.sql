SELECT a.region, avg(r.averageRating) AS Average_Rating, CAST(sum(r.numVotes) AS BIGINT) AS Total_Votes
FROM title_akas a JOIN title_ratings r ON a.titleId = r.tconst
GROUP BY a.region
HAVING sum(r.numVotes) > 1000
ORDER BY Average_Rating DESC, a.region
LIMIT 10
