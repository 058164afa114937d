WITH turns AS (
    SELECT 0 AS plan, unnest(generate_series(1, 7)) AS lap, roster_seq, driver_id, base AS capacity, districts
    FROM {{fleet_entries}}
), slots AS (
    SELECT 0 AS plan, * FROM {{pool_slots}}
)
SELECT product_seq, slots.product_id, slots.district, lap::INT AS day_no, roster_seq, driver_id
FROM slots LEFT JOIN {{taken_in_turn}} USING (product_seq)
