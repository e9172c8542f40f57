principals AS (
  SELECT tconst, ordering, nconst, category, job
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY nconst, tconst
      ORDER BY ordering NULLS FIRST, category NULLS FIRST, job NULLS FIRST) AS rn
    FROM title_principals)
  WHERE rn = 1)
