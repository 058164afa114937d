WITH reports AS (
    SELECT *, reported_at::DATE AS work_date,
           epoch_us(reported_at) - lag(epoch_us(reported_at)) OVER (
               PARTITION BY driver_id, reported_at::DATE ORDER BY reported_at) AS gap
    FROM (SELECT DISTINCT * FROM health_reports WHERE reported_at IS NOT NULL)
), days AS (
    SELECT driver_id, work_date,
           TRY_CAST(trunc(max(step) FILTER (isfinite(step))) AS INT) AS steps,
           TRY_CAST(trunc(avg(heart_rate) FILTER (isfinite(heart_rate))) AS INT) AS avg_hr,
           nullif(sum(gap) FILTER (gap <= 3600e6), 0) / 3600e6 AS work_hours,
           arg_max(COLUMNS('finish.|condition_status'), (reported_at, report_id))
    FROM reports GROUP BY driver_id, work_date
), feed AS (
    SELECT days.*, career, if(isfinite(height), height, NULL) AS height,
           if(isfinite(weight), weight, NULL) AS weight
    FROM days LEFT JOIN driver_profiles USING (driver_id)
), stored AS (
    SELECT * EXCLUDE (outcome) FROM {{history_upsert}}
), completed AS (
    SELECT driver_id, work_date, coalesce(s.career, f.career) AS career,
           coalesce(s.height, f.height) AS height, coalesce(s.weight, f.weight) AS weight,
           coalesce(s.steps, f.steps) AS steps, coalesce(s.avg_hr, f.avg_hr) AS avg_hr,
           coalesce(s.work_hours, f.work_hours) AS work_hours, deliveries,
           coalesce(s.finish1, f.finish1) AS finish1, coalesce(s.finish2, f.finish2) AS finish2,
           coalesce(s.finish3, f.finish3) AS finish3,
           coalesce(s.condition_status, f.condition_status) AS condition_status, capacity_label
    FROM feed f LEFT JOIN stored s USING (driver_id, work_date)
)
SELECT completed.*,
       CASE WHEN stored.work_date IS NULL THEN 'insert'
            WHEN completed IS DISTINCT FROM stored THEN 'filled' ELSE 'keep' END AS outcome
FROM completed LEFT JOIN stored
    ON stored.driver_id = completed.driver_id AND stored.work_date = completed.work_date
