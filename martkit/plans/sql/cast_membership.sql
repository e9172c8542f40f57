WITH tokens AS (
  SELECT DISTINCT trim(tok, ' ') AS Name, Title, Director
  FROM (SELECT unnest(string_split("Cast", ',')) AS tok, Title, Director FROM bollywood_films WHERE "Cast" IS NOT NULL)
  WHERE trim(tok, ' ') <> ''),
people AS (
  SELECT DISTINCT trim(Name, ' ') AS Name, 'actor' AS role FROM bollywood_actors WHERE Name IS NOT NULL
  UNION
  SELECT DISTINCT trim(Name, ' ') AS Name, 'actress' AS role FROM bollywood_actress WHERE Name IS NOT NULL)
SELECT DISTINCT p.Name, p.role, t.Title, t.Director FROM people p JOIN tokens t ON p.Name = t.Name
