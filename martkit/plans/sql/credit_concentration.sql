WITH per_person AS (SELECT category, nconst, count(*) AS n FROM title_principals GROUP BY category, nconst)
SELECT category, CAST(sum(n) AS BIGINT) AS credits, count(nconst) AS people, max(n) AS top_credits,
       max(n) / sum(n) AS top_share
FROM per_person GROUP BY category ORDER BY credits DESC, category NULLS FIRST
