-- with: title
SELECT a.region, avg(t.averageRating) AS averageRating
FROM title_akas a JOIN title t ON a.titleId = t.tconst
WHERE a.region IS NOT NULL AND a.region <> '\N'
GROUP BY a.region
