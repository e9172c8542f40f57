-- with: title, pairs
SELECT genre, tconst FROM pairs
