-- with: title
SELECT category, CASE WHEN startYear > 0 THEN CAST(floor(startYear / 10) * 10 AS BIGINT) END AS decade, count(*) AS credits
FROM (SELECT DISTINCT nconst, tconst, category FROM title_principals WHERE nconst IN (SELECT nconst FROM name_basics)) c
JOIN (SELECT tconst, max(startYear) AS startYear FROM title GROUP BY tconst) t USING (tconst)
GROUP BY ALL
