WITH turns AS (
    SELECT run_id AS plan, 1 AS lap, roster_seq, driver_id, base AS capacity, districts FROM {{run_entries}}
), slots AS (
    SELECT run_id AS plan, product_seq, product_id, district,
           row_number() OVER (PARTITION BY run_id, district ORDER BY product_seq) AS slot
    FROM {{unassigned_product_scan}}
)
SELECT plan AS run_id, row_number() OVER (PARTITION BY plan ORDER BY roster_seq, pref, slot) AS request_no,
       product_seq, product_id, driver_id,
       json_object('productId', product_id, 'driverId', driver_id)::TEXT AS payload
FROM {{taken_in_turn}}
