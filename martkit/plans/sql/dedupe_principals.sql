-- with: principals
SELECT * FROM principals
