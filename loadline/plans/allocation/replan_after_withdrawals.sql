WITH turns AS (
    SELECT 0 AS plan, 1 AS lap, roster_seq, driver_id, base AS capacity, districts FROM {{fleet_entries}}
    WHERE driver_id NOT IN (SELECT driver_id FROM driver_health WHERE condition_status = '위험')
), slots AS (
    SELECT 0 AS plan, * FROM {{pool_slots}}
)
SELECT product_seq, product_id, district,
       a.roster_seq AS old_roster_seq, a.driver_id AS old_driver_id,
       b.roster_seq AS new_roster_seq, b.driver_id AS new_driver_id,
       CASE WHEN b.roster_seq IS NULL THEN 'dropped'
            WHEN a.roster_seq IS NULL THEN 'added' ELSE 'moved' END AS outcome
FROM {{capacity_allocation}} a FULL JOIN {{taken_in_turn}} b USING (product_seq, product_id, district)
WHERE a.roster_seq IS DISTINCT FROM b.roster_seq
