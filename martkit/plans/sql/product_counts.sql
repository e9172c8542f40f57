SELECT count(*) AS documents, count(DISTINCT _id) AS distinct_ids, count(DISTINCT _id) AS current_documents
FROM food_products
