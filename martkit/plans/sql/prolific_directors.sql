SELECT Director, count(Title) AS count FROM bollywood_films
WHERE Director IS NOT NULL AND Director <> 'Unknown'
GROUP BY Director ORDER BY count DESC, Director LIMIT 10
