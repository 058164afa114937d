-- Each courier's last seven dated rows, summed up.
WITH recent AS (
    SELECT *, count(*) OVER (PARTITION BY driver_id) AS records
    FROM {{finite_history}} WHERE driver_id IS NOT NULL AND work_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY work_date DESC, record_id DESC) <= 7
)
SELECT driver_id, records, min(work_date) AS first_date, max(work_date) AS last_date,
       avg(steps) AS steps_mean_7, avg(work_hours) AS work_hours_mean_7,
       avg(deliveries) AS deliveries_mean_7, stddev_samp(deliveries) AS deliveries_std_7,
       list([steps, avg_hr, work_hours, deliveries] ORDER BY work_date, record_id) AS seq
FROM recent GROUP BY ALL
