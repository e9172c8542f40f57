SELECT count(*) FILTER (WHERE packaging = 'Plastic') AS matches FROM food_products
