WITH fit AS MATERIALIZED (
    SELECT * FROM {{fleet_entries}}
    WHERE driver_id NOT IN (SELECT driver_id FROM driver_health WHERE condition_status = '위험')
), unmoved AS MATERIALIZED (
    SELECT * FROM {{capacity_allocation}} SEMI JOIN fit USING (roster_seq)
), turns AS (
    SELECT 0 AS plan, 1 AS lap, roster_seq, driver_id, districts,
           base - coalesce(held, 0) AS capacity
    FROM fit
    LEFT JOIN (SELECT roster_seq, count(*) AS held FROM unmoved GROUP BY ALL) USING (roster_seq)
), slots AS (
    SELECT 0 AS plan, * REPLACE (row_number() OVER (PARTITION BY district ORDER BY slot) AS slot)
    FROM {{pool_slots}} ANTI JOIN unmoved USING (product_seq)
)
SELECT product_seq, product_id, district, roster_seq, driver_id, true AS kept FROM unmoved
UNION ALL
SELECT product_seq, product_id, district, roster_seq, driver_id, false FROM {{taken_in_turn}}
