SELECT a.Name, count(*) AS count
FROM bollywood_films f JOIN bollywood_actress a ON f.Title = a.Debut_aslead_role
GROUP BY a.Name ORDER BY count DESC, a.Name NULLS FIRST LIMIT 10
