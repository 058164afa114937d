WITH versions AS (
    SELECT *, row_number() OVER (ORDER BY reported_at NULLS FIRST, report_id NULLS FIRST) AS age
    FROM (FROM driver_health UNION ALL BY NAME FROM health_reports WHERE reported_at IS NOT NULL)
)
SELECT *, coalesce(step::TEXT, heart_rate::TEXT, finish1, finish2, finish3, condition_status) IS NOT NULL
              AS has_health
FROM (
    SELECT driver_id, arg_max(step, age) FILTER (isfinite(step)) AS step,
           arg_max(heart_rate, age) FILTER (isfinite(heart_rate)) AS heart_rate,
           arg_max(finish1, age) AS finish1, arg_max(finish2, age) AS finish2,
           arg_max(finish3, age) AS finish3, arg_max(condition_status, age) AS condition_status,
           max(reported_at) AS reported_at
    FROM versions GROUP BY driver_id
)
