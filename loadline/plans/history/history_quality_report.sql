WITH checked AS (
    SELECT driver_id,
           driver_id IS NULL OR driver_id = 0 AS no_driver,
           work_date IS NULL AS no_date,
           driver_id IS NOT NULL AND work_date IS NOT NULL
               AND record_id > min(record_id) OVER (PARTITION BY driver_id, work_date) AS repeated_day,
           received_at::DATE - work_date >= 2 AS late,
           coalesce(height, 0) = 0 OR coalesce(weight, 0) = 0 AS no_bmi,
           steps IS NULL OR avg_hr IS NULL OR work_hours IS NULL OR deliveries IS NULL AS missing_reading,
           deliveries < 4 OR steps < 2000 OR work_hours < 2 OR work_hours > 10 AS out_of_range,
           career IS NULL OR career NOT IN ('beginner', 'experienced', 'expert') AS uncoded_career,
           finish1 NOT IN ('적었다', '비슷했다', '많았다')
               OR finish2 NOT IN ('전혀 아니다', '약간 그렇다', '매우 그렇다')
               OR finish3 NOT IN ('적게', '평소대로', '더 많이')
               OR condition_status NOT IN ('위험', '불안', '좋음') AS unknown_answer,
           capacity_label IS NULL AS no_label
    FROM {{finite_history}}
    UNION ALL BY NAME
    SELECT NULL AS driver_id
)
SELECT check_name, count(*) FILTER (fails) AS failing_rows,
       count(DISTINCT driver_id) FILTER (fails) AS drivers
FROM checked UNPIVOT INCLUDE NULLS (fails FOR check_name IN (COLUMNS(* EXCLUDE (driver_id))))
GROUP BY check_name
