SELECT _id, product_name, brands FROM food_products
WHERE brands IN ('oskar''s', 'corvo', 'Corvo', 'tindra', 'vimba')
ORDER BY product_name NULLS FIRST, _id, brands
LIMIT 5
