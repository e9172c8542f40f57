-- with: title, principals
, p1 AS (SELECT * FROM principals WHERE nconst IN (SELECT nconst FROM name_basics)),
p2 AS (SELECT * FROM p1 WHERE tconst IN (SELECT tconst FROM title)),
e1 AS (SELECT * FROM title_episode WHERE tconst IN (SELECT tconst FROM title)),
e2 AS (SELECT * FROM e1 WHERE parentTconst IN (SELECT tconst FROM title)),
a1 AS (SELECT * FROM title_akas WHERE titleId IN (SELECT tconst FROM title)),
b1 AS (SELECT * FROM bollywood_actress WHERE Debut_aslead_role IN (SELECT Title FROM bollywood_films WHERE Title IS NOT NULL))
SELECT 'principals_nconst' AS relationship, (SELECT count(*) FROM principals) - (SELECT count(*) FROM p1) AS removed, (SELECT count(*) FROM p1) AS remaining
UNION ALL SELECT 'principals_tconst', (SELECT count(*) FROM p1) - (SELECT count(*) FROM p2), (SELECT count(*) FROM p2)
UNION ALL SELECT 'episode_tconst', (SELECT count(*) FROM title_episode) - (SELECT count(*) FROM e1), (SELECT count(*) FROM e1)
UNION ALL SELECT 'episode_parent', (SELECT count(*) FROM e1) - (SELECT count(*) FROM e2), (SELECT count(*) FROM e2)
UNION ALL SELECT 'akas_titleid', (SELECT count(*) FROM title_akas) - (SELECT count(*) FROM a1), (SELECT count(*) FROM a1)
UNION ALL SELECT 'actress_debut', (SELECT count(*) FROM bollywood_actress) - (SELECT count(*) FROM b1), (SELECT count(*) FROM b1)
