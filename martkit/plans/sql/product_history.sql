-- Versions per product in order of time; of several rows at one time, the first by its other columns
WITH versions AS (
  SELECT * FROM food_products WHERE last_modified_t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _id, last_modified_t ORDER BY code NULLS FIRST, product_name NULLS FIRST, brands NULLS FIRST, creator NULLS FIRST,
                             categories NULLS FIRST, packaging NULLS FIRST, manufacturing_places NULLS FIRST, stores NULLS FIRST) = 1)
SELECT _id, row_number() OVER product AS version, last_modified_t AS valid_from, lead(last_modified_t) OVER product AS valid_to,
       code, product_name, brands, creator, categories, packaging, manufacturing_places, stores
FROM versions WINDOW product AS (PARTITION BY _id ORDER BY last_modified_t)
