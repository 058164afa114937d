-- The waiting parcels that were created before the day of the newest one.
SELECT product_seq, product_id, {{district_of_address}} AS district FROM unassigned_products
WHERE created_at::DATE < (SELECT max(created_at)::DATE FROM unassigned_products)
