SELECT row_number() OVER (ORDER BY roster_seq, item_no) AS request_no, roster_seq, item_no,
       driver_id, product_id,
       '{"productId":' || product_id || ',"driverId":' || driver_id || '}' AS payload
FROM (
    SELECT roster_seq, driver_id, unnest(product_ids) AS product_id,
           generate_subscripts(product_ids, 1)::INT AS item_no
    FROM {{driver_loads}})
