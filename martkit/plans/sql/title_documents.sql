WITH named AS (SELECT nconst, nullif(primaryName, '\N') AS name FROM name_basics),
listed AS (
  SELECT tconst, unnest(string_split(directors, ',')) AS id, generate_subscripts(string_split(directors, ','), 1) AS place
  FROM title_crew WHERE directors <> '\N'),
directing AS (
  SELECT tconst, list({'id': id, 'name': name} ORDER BY place) AS directors
  FROM (SELECT tconst, id, min(place) AS place FROM listed GROUP BY ALL) LEFT JOIN named ON id = nconst GROUP BY tconst),
credited AS (
  SELECT tconst, list({'id': c.nconst, 'name': name, 'category': category} ORDER BY place, c.nconst, category) AS credits
  FROM (SELECT tconst, nconst, category, min(ordering) AS place FROM title_principals GROUP BY ALL) c LEFT JOIN named n ON c.nconst = n.nconst
  GROUP BY tconst),
listed_genres AS (
  SELECT tconst, list(genre ORDER BY place) AS genres
  FROM (SELECT tconst, genre, min(place) AS place
        FROM (SELECT tconst, unnest(string_split(genres, ',')) AS genre, generate_subscripts(string_split(genres, ','), 1) AS place
              FROM title_basics WHERE genres <> '\N') GROUP BY ALL)
  GROUP BY tconst),
others AS (
  SELECT tconst, list(title ORDER BY title) AS aliases
  FROM (SELECT DISTINCT tconst, title FROM title_akas JOIN title_basics ON titleId = tconst WHERE title IS NOT NULL AND title IS DISTINCT FROM primaryTitle)
  GROUP BY tconst)
SELECT tconst AS id, primaryTitle AS title, titleType AS type, CAST(nullif(startYear, '\N') AS BIGINT) AS start_year,
       averageRating AS rating, numVotes AS votes, coalesce(genres_of.genres, []) AS genres,
       coalesce(directing.directors, []) AS directors, coalesce(credits, []) AS credits, coalesce(aliases, []) AS aliases
FROM title_basics LEFT JOIN title_ratings USING (tconst) LEFT JOIN directing USING (tconst) LEFT JOIN credited USING (tconst)
LEFT JOIN listed_genres genres_of USING (tconst) LEFT JOIN others USING (tconst)
