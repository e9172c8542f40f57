SELECT b.tconst, b.titleType, b.primaryTitle, r.averageRating, r.numVotes
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
WHERE b.titleType = 'short'
ORDER BY r.averageRating DESC, b.tconst LIMIT 10
