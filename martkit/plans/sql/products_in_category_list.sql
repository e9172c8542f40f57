SELECT _id, product_name FROM food_products
WHERE categories = 'Snacks, Sweet snacks, Confectioneries, Candies, Chews'
