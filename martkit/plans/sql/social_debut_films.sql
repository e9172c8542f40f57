SELECT f.Title, f.Director, f.Year, f.Genre, f.Release_Month, f.Release_Date, f."Cast",
       a.Name, a.Height_in_cm_, a.Debut_aslead_role
FROM bollywood_films f JOIN bollywood_actress a ON f.Title = a.Debut_aslead_role
WHERE f.Genre = 'social'
ORDER BY f.Year NULLS FIRST, f.Title, f.Director NULLS FIRST, a.Name NULLS FIRST LIMIT 10
