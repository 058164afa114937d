SELECT *, row_number() OVER (PARTITION BY district ORDER BY product_seq) AS slot
FROM (SELECT product_seq, product_id, {{district_of_address}} AS district FROM unassigned_products)
