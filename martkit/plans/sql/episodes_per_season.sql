-- with: title
SELECT parentTconst, CASE WHEN seasonNumber = '\N' THEN NULL ELSE CAST(seasonNumber AS BIGINT) END AS season,
       count(*) AS episodes
FROM title_episode
WHERE tconst IN (SELECT tconst FROM title) AND parentTconst IN (SELECT tconst FROM title)
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
