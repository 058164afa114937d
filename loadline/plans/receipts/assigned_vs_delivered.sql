WITH planned AS (
    SELECT plan_date, driver_id, count(DISTINCT product_id) AS parcels FROM {{accepted_assignments}}
    WHERE plan_date <= (SELECT max(work_date) FROM driver_history) GROUP BY ALL
), reported AS (
    SELECT work_date AS plan_date, driver_id, deliveries AS delivered FROM {{courier_days}}
    WHERE work_date IN (SELECT plan_date FROM planned)
)
SELECT plan_date, driver_id, coalesce(parcels, 0) AS assigned, delivered,
       CASE WHEN delivered IS NULL THEN 'unreported' WHEN assigned = 0 THEN 'unplanned'
            WHEN delivered < assigned THEN 'short' WHEN delivered > assigned THEN 'over'
            ELSE 'match' END AS outcome
FROM planned FULL JOIN reported USING (plan_date, driver_id)
