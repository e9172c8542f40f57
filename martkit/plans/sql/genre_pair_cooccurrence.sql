-- with: title, pairs
SELECT a.genre AS genre_a, b.genre AS genre_b, count(DISTINCT tconst) AS titles
FROM pairs a JOIN pairs b USING (tconst) WHERE a.genre < b.genre
GROUP BY ALL
