SELECT _id, 'name missing' AS issue, CAST(NULL AS VARCHAR) AS value FROM food_products WHERE coalesce(trim(product_name, ' '), '') = ''
UNION ALL
SELECT _id, 'check digit', _id FROM food_products
WHERE regexp_full_match(_id, '[0-9]{13}')
  AND list_sum(list_transform(range(1, 14), lambda i: TRY_CAST(substr(_id, i, 1) AS INT) * CASE WHEN i % 2 = 0 THEN 3 ELSE 1 END)) % 10 <> 0
UNION ALL
SELECT _id, 'category repeated', unnest(list_distinct(list_filter(entries, lambda e: e <> '' AND len(list_filter(entries, lambda f: f = e)) > 1)))
FROM (SELECT _id, list_transform(string_split(categories, ','), lambda e: lower(trim(e, ' '))) AS entries FROM food_products WHERE categories IS NOT NULL)
