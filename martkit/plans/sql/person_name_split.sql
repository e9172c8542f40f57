SELECT nconst,
       CASE WHEN primaryName IS NULL THEN NULL ELSE string_split(primaryName, ' ')[1] END AS firstName,
       CASE WHEN primaryName IS NULL THEN NULL
            WHEN len(string_split(primaryName, ' ')) >= 2 THEN string_split(primaryName, ' ')[-1]
            ELSE '\N' END AS lastName,
       CASE WHEN birthYear = '\N' THEN 0 ELSE CAST(birthYear AS BIGINT) END AS birthYear,
       CASE WHEN deathYear = '\N' THEN 0 ELSE CAST(deathYear AS BIGINT) END AS deathYear
FROM name_basics
