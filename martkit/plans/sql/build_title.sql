-- with: title
SELECT * FROM title
