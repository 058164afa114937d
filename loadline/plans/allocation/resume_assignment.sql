WITH accepted AS {{latest_plan_pairs}}, turns AS (
    SELECT 0 AS plan, 1 AS lap, roster_seq, driver_id, districts,
           least(base, greatest(0, sum(base) OVER (PARTITION BY driver_id ORDER BY roster_seq)
                                   - coalesce(pairs, 0)))::BIGINT AS capacity
    FROM {{fleet_entries}}
    LEFT JOIN (SELECT driver_id, count(*) AS pairs FROM accepted GROUP BY driver_id) USING (driver_id)
), slots AS (
    SELECT 0 AS plan, * REPLACE (row_number() OVER (PARTITION BY district ORDER BY slot) AS slot)
    FROM {{pool_slots}} WHERE product_id NOT IN (SELECT product_id FROM accepted)
)
SELECT product_seq, product_id, district, roster_seq, driver_id FROM {{taken_in_turn}}
