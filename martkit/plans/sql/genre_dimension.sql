-- with: title, pairs
SELECT DISTINCT sha1(genre) AS genre_id, genre FROM pairs
