SELECT nconst, primaryName,
       CASE WHEN birthYear = '\N' THEN 0 ELSE CAST(birthYear AS BIGINT) END AS birthYear,
       CASE WHEN deathYear = '\N' THEN 0 ELSE CAST(deathYear AS BIGINT) END AS deathYear,
       primaryProfession, knownForTitles
FROM name_basics
