-- The history rows with seven predecessors, and all that is derived from those.
SELECT *, capacity_label AS target_capacity,
       weight / pow(nullif(height, 0) / 100, 2) AS bmi,
       avg(steps) OVER previous AS steps_mean_7,
       avg(work_hours) OVER previous AS work_hours_mean_7,
       avg(deliveries) OVER previous AS deliveries_mean_7,
       stddev_samp(deliveries) OVER previous AS deliveries_std_7,
       list([steps, avg_hr, work_hours, deliveries]) OVER previous AS seq,
       last_value(capacity_label) OVER previous AS previous_label,
       max(received_at) OVER previous AS window_received_at
FROM {{finite_history}}, LATERAL {{codes_of_row}}
WHERE driver_id IS NOT NULL
WINDOW previous AS (PARTITION BY driver_id ORDER BY work_date NULLS LAST, record_id
                    ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER previous = 7
