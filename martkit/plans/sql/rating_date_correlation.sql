-- with: title, films, film_dates
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(f.Numerical_Date) > 0 AND var_pop(t.averageRating) > 0
            THEN corr(f.Numerical_Date, t.averageRating) END AS corr_rating,
       CASE WHEN count(t.numVotes) >= 2
              AND var_pop(CASE WHEN t.numVotes IS NOT NULL THEN f.Numerical_Date END) > 0
              AND var_pop(t.numVotes) > 0
            THEN corr(f.Numerical_Date, t.numVotes) END AS corr_votes
FROM film_dates f JOIN title t ON f.Title = t.primaryTitle
WHERE f.Numerical_Date IS NOT NULL AND t.averageRating IS NOT NULL
