WITH turns AS (
    SELECT 0 AS plan, unnest(generate_series(1, base)) AS lap, roster_seq, driver_id, 1 AS capacity, districts
    FROM {{fleet_entries}}
), slots AS (
    SELECT 0 AS plan, * FROM {{pool_slots}}
)
SELECT product_seq, product_id, district, roster_seq, driver_id, lap::INT AS round_no
FROM {{taken_in_turn}}
