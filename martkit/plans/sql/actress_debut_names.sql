-- with: actresses
SELECT * FROM actresses
