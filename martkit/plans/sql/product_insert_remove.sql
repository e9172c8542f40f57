WITH cur AS (SELECT DISTINCT _id FROM food_products)
SELECT 'after_insert' AS stage, (SELECT count(*) FROM cur WHERE _id <> '00649327') + 1 AS documents, 1 AS matches
UNION ALL
SELECT 'after_remove', (SELECT count(*) FROM cur WHERE _id <> '00649327'), 0
