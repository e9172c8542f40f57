-- with: title
SELECT parentTconst, count(tconst) AS num_episodes
FROM title_episode
WHERE tconst IN (SELECT tconst FROM title) AND parentTconst IN (SELECT tconst FROM title)
GROUP BY parentTconst HAVING count(tconst) > 10
ORDER BY num_episodes DESC, parentTconst LIMIT 10
