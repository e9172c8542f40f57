-- with: title, films, film_dates, actors, actresses
, names AS (SELECT nconst FROM name_basics),
bridge AS (SELECT sha1(unnest(string_split(genres, ','))) AS genre_id, tconst FROM title),
genre AS (SELECT DISTINCT sha1(g) AS genre_id, g AS genre FROM (SELECT unnest(string_split(genres, ',')) AS g FROM title))
SELECT 'actors_name' AS check_name, (SELECT count(*) FROM (SELECT 1 FROM actors GROUP BY firstName, lastName HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'actresses_name', (SELECT count(*) FROM (SELECT 1 FROM actresses GROUP BY firstName, lastName HAVING count(*) > 1))
UNION ALL SELECT 'films_key', (SELECT count(*) FROM (SELECT 1 FROM film_dates GROUP BY Title, Director HAVING count(*) > 1))
UNION ALL SELECT 'names_key', (SELECT count(*) FROM (SELECT 1 FROM names GROUP BY nconst HAVING count(*) > 1))
UNION ALL SELECT 'bridge_key', (SELECT count(*) FROM (SELECT 1 FROM bridge GROUP BY genre_id, tconst HAVING count(*) > 1))
UNION ALL SELECT 'genre_key', (SELECT count(*) FROM (SELECT 1 FROM genre GROUP BY genre_id HAVING count(*) > 1))
UNION ALL SELECT 'actress_orphans', (SELECT count(*) FROM actresses WHERE Debut_aslead_role IS NULL
                                     OR Debut_aslead_role NOT IN (SELECT Title FROM film_dates WHERE Title IS NOT NULL))
