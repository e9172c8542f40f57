-- with: title
SELECT g.genre, avg(t.averageRating) AS averageRating, CAST(sum(t.numVotes) AS BIGINT) AS numVotes
FROM (SELECT DISTINCT genre, sha1(genre) AS genre_id FROM (SELECT unnest(string_split(genres, ',')) AS genre FROM title)) g
JOIN (SELECT sha1(unnest(string_split(genres, ','))) AS genre_id, tconst FROM title) b ON g.genre_id = b.genre_id
JOIN title t ON b.tconst = t.tconst
GROUP BY g.genre
ORDER BY averageRating DESC NULLS LAST, g.genre
