WITH turns AS (
    SELECT 0 AS plan, 1 AS lap, roster_seq, driver_id, base AS capacity, districts[:1] AS districts
    FROM {{fleet_entries}}
), slots AS (
    SELECT 0 AS plan, * FROM {{pool_slots}}
)
SELECT product_seq, product_id, district, roster_seq, driver_id,
       row_number() OVER (PARTITION BY roster_seq ORDER BY slot)::INT AS pick_no
FROM {{taken_in_turn}}
