WITH grid AS (
    SELECT driver_id, (SELECT max(work_date) FROM driver_history) - unnest(range(90))::INT AS calendar_date
    FROM (SELECT DISTINCT driver_id FROM roster WHERE driver_id <> 0)
), worked AS (
    SELECT driver_id, work_date, count(*) AS records, arg_max_null(deliveries, record_id) AS deliveries
    FROM driver_history WHERE work_date IS NOT NULL GROUP BY ALL
)
SELECT grid.driver_id, calendar_date, isodow(calendar_date) >= 6 AS is_weekend,
       if(work_date = calendar_date, records, 0) AS records,
       if(work_date = calendar_date, deliveries, NULL) AS deliveries,
       (calendar_date - work_date)::INT AS days_since_worked
FROM grid ASOF LEFT JOIN worked ON grid.driver_id = worked.driver_id AND calendar_date >= work_date
WHERE calendar_date IS NOT NULL
