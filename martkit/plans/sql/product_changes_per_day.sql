SELECT CAST(to_timestamp(last_modified_t) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS changes,
       count(DISTINCT _id) AS distinct_ids
FROM food_products WHERE last_modified_t IS NOT NULL
GROUP BY 1
