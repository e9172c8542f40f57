films AS (
  SELECT Title, Director, Year, Genre, Release_Month, Release_Date, "Cast"
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY Title, Director
      ORDER BY Year NULLS FIRST, Genre NULLS FIRST, Release_Month NULLS FIRST,
               Release_Date NULLS FIRST, "Cast" NULLS FIRST) AS rn
    FROM bollywood_films)
  WHERE rn = 1)
