SELECT _id, code, product_name FROM food_products WHERE last_modified_t >= 1601856000
