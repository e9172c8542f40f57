SELECT _id, code, creator, product_name, brands FROM food_products
WHERE manufacturing_places = 'Austin, TX' AND stores = 'Whole Foods'
