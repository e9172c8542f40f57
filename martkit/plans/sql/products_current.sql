SELECT _id, code, product_name, brands, creator, categories, packaging, manufacturing_places, stores, last_modified_t
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY _id
    ORDER BY (last_modified_t IS NOT NULL) DESC, last_modified_t DESC NULLS LAST,
             code DESC NULLS LAST, product_name DESC NULLS LAST, brands DESC NULLS LAST,
             creator DESC NULLS LAST, categories DESC NULLS LAST, packaging DESC NULLS LAST,
             manufacturing_places DESC NULLS LAST, stores DESC NULLS LAST) AS rn
  FROM food_products)
WHERE rn = 1
