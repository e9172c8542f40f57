actors AS (
  SELECT CASE WHEN Name IS NULL THEN NULL ELSE string_split(Name, ' ')[1] END AS firstName,
         CASE WHEN Name IS NULL THEN NULL
              WHEN len(string_split(Name, ' ')) >= 2 THEN string_split(Name, ' ')[2]
              ELSE '\N' END AS lastName,
         Height_in_cm_
  FROM bollywood_actors)
