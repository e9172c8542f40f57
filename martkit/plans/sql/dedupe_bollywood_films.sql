-- with: films
SELECT * FROM films
