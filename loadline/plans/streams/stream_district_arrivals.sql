SELECT district, date_trunc('hour', created_at) AS hour_start, count(*) AS parcels,
       min(product_seq) AS first_product_seq
FROM (SELECT *, {{district_of_address}} AS district FROM unassigned_products)
GROUP BY ALL
