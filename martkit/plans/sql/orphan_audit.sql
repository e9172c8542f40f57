SELECT 'principals_nconst' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE nconst IS NULL OR nconst NOT IN (SELECT nconst FROM name_basics WHERE nconst IS NOT NULL)) AS orphan_rows
FROM title_principals
UNION ALL SELECT 'principals_tconst', count(*), count(*) FILTER (WHERE tconst IS NULL OR tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)) FROM title_principals
UNION ALL SELECT 'crew_tconst', count(*), count(*) FILTER (WHERE tconst IS NULL OR tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)) FROM title_crew
UNION ALL SELECT 'ratings_tconst', count(*), count(*) FILTER (WHERE tconst IS NULL OR tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)) FROM title_ratings
UNION ALL SELECT 'episode_tconst', count(*), count(*) FILTER (WHERE tconst IS NULL OR tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)) FROM title_episode
UNION ALL SELECT 'episode_parent', count(*), count(*) FILTER (WHERE parentTconst IS NULL OR parentTconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)) FROM title_episode
UNION ALL SELECT 'akas_titleid', count(*), count(*) FILTER (WHERE titleId IS NULL OR titleId NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)) FROM title_akas
UNION ALL SELECT 'actress_debut', count(*), count(*) FILTER (WHERE Debut_aslead_role IS NULL OR Debut_aslead_role NOT IN (SELECT Title FROM bollywood_films WHERE Title IS NOT NULL)) FROM bollywood_actress
