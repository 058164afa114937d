WITH turns AS (
    SELECT 0 AS plan, 1 AS lap, roster_seq, driver_id, base AS capacity, districts FROM {{fleet_entries}}
), slots AS (
    SELECT 0 AS plan, *, row_number() OVER (PARTITION BY district ORDER BY product_seq) AS slot
    FROM {{early_parcels}}
)
SELECT product_seq, product_id, district, roster_seq, driver_id FROM {{taken_in_turn}}
