-- with: title, pairs
SELECT sha1(genre) AS genre_id, tconst FROM pairs
