title AS (
  SELECT b.tconst, b.titleType, b.primaryTitle, b.originalTitle, b.isAdult,
         CASE WHEN b.startYear = '\N' THEN 0 ELSE CAST(b.startYear AS BIGINT) END AS startYear,
         CASE WHEN b.endYear = '\N' THEN 0 ELSE CAST(b.endYear AS BIGINT) END AS endYear,
         CASE WHEN b.runtimeMinutes = '\N' THEN 0 ELSE CAST(b.runtimeMinutes AS BIGINT) END AS runtimeMinutes,
         b.genres, c.directors, c.writers, r.averageRating, r.numVotes
  FROM title_basics b
  JOIN title_crew c ON b.tconst = c.tconst
  LEFT JOIN title_ratings r ON b.tconst = r.tconst)
