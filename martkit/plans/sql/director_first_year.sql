SELECT Director, min(Year) AS First_Year FROM bollywood_films
GROUP BY Director HAVING min(Year) > 1930
ORDER BY Director NULLS FIRST LIMIT 10
