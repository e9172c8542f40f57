pairs AS (
  SELECT unnest(string_split(genres, ',')) AS genre, tconst FROM title WHERE genres IS NOT NULL)
