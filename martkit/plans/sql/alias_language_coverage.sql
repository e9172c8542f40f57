SELECT region, language, count(*) AS aliases, count(DISTINCT titleId) AS titles
FROM title_akas GROUP BY region, language ORDER BY aliases DESC, region NULLS FIRST, language NULLS FIRST
