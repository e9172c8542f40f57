SELECT _id, creator, product_name, brands FROM food_products
WHERE brands = 'Pellan' AND product_name IS NOT NULL
ORDER BY product_name, _id, creator
