WITH turns AS (
    SELECT 0 AS plan, 1 AS lap, roster_seq, driver_id, base AS capacity, districts FROM {{fleet_entries}}
), slots AS (
    SELECT 0 AS plan, * FROM {{pool_slots}}
)
SELECT product_seq, product_id, district, slot, roster_seq, driver_id, pref FROM {{taken_in_turn}}
