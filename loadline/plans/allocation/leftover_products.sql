SELECT product_seq, product_id, district,
       if(district IN (SELECT district FROM {{driver_districts}}), 'no_capacity', 'no_driver') AS reason,
       row_number() OVER (PARTITION BY district ORDER BY product_seq) AS next_slot
FROM {{pool_slots}} WHERE product_seq NOT IN (SELECT product_seq FROM {{capacity_allocation}})
