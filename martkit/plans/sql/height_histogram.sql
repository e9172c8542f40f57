SELECT Height_in_cm_, count(Height_in_cm_) AS count FROM bollywood_actors
GROUP BY Height_in_cm_ HAVING count(Height_in_cm_) >= 10
ORDER BY Height_in_cm_ DESC LIMIT 10
