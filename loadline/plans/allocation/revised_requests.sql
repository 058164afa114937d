WITH moves AS MATERIALIZED {{replan_after_withdrawals}}, earlier AS (
    SELECT product_id, old_driver_id AS driver_id FROM moves WHERE old_driver_id IS NOT NULL
), later AS (
    SELECT product_id, new_driver_id AS driver_id FROM moves WHERE new_driver_id IS NOT NULL
), changes AS (
    SELECT *, 'added' AS change FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL
    SELECT *, 'withdrawn' FROM (FROM earlier EXCEPT ALL FROM later)
)
SELECT product_id, driver_id,
       '{"productId":' || product_id || ',"driverId":' || driver_id || '}' AS payload,
       (SELECT max(created_at)::DATE + 1 FROM unassigned_products) AS plan_date, change
FROM changes
