SELECT tconst, avg(rating) AS averageRating, count(*) AS numVotes
FROM (SELECT tconst, rating, row_number() OVER (PARTITION BY uconst, tconst ORDER BY voted_at DESC NULLS LAST, rating DESC) AS place
      FROM title_votes WHERE rating BETWEEN 1 AND 10)
WHERE place = 1 GROUP BY tconst
