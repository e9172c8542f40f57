SELECT p.tconst, p.ordering, p.nconst, p.category, p.job, e.tconst AS episode_tconst,
       e.parentTconst, e.seasonNumber, e.episodeNumber
FROM title_principals p JOIN title_episode e ON p.tconst = e.tconst
WHERE p.category = 'actor'
ORDER BY p.ordering, p.tconst, p.nconst, p.job LIMIT 10
