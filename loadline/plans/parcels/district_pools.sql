SELECT district, count(*) AS parcels, min(product_seq) AS first_product_seq,
       min(created_at) AS oldest_created_at
FROM (SELECT *, {{district_of_address}} AS district FROM unassigned_products)
GROUP BY district
