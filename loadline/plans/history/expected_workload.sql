SELECT record_id, driver_id, work_date, base,
       base * CASE WHEN isodow(work_date) >= 6 THEN 0.8e0 WHEN isodow(work_date) < 6 THEN 1 END
           AS expected_deliveries,
       4 + base / 10 AS expected_hours,
       8000 + 200e0 * deliveries AS expected_steps,
       80 + deliveries / 2 AS expected_hr,
       deliveries / expected_deliveries AS deliveries_ratio,
       work_hours / expected_hours AS hours_ratio,
       steps / nullif(expected_steps, 0) AS steps_ratio,
       avg_hr / nullif(expected_hr, 0) AS hr_ratio
FROM {{finite_history}}
