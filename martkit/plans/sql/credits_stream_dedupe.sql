SELECT nconst, tconst, count(*) AS credits FROM title_principals GROUP BY nconst, tconst
