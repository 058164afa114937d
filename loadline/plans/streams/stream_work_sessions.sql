WITH marked AS (
    SELECT *, coalesce(reported_at > lag(reported_at) OVER (PARTITION BY driver_id ORDER BY reported_at)
                                     + INTERVAL 60 MINUTE, true) AS starts
    FROM (SELECT DISTINCT * FROM health_reports WHERE reported_at IS NOT NULL)
), sessions AS (
    SELECT *, max(if(starts, reported_at, NULL)) OVER (PARTITION BY driver_id ORDER BY reported_at)
                  AS started_at
    FROM marked
)
SELECT driver_id, started_at, max(reported_at) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 60e6 AS work_minutes, count(*) AS reports,
       avg(heart_rate) FILTER (isfinite(heart_rate)) AS mean_heart_rate,
       max(heart_rate) FILTER (isfinite(heart_rate)) AS max_heart_rate
FROM sessions GROUP BY driver_id, started_at
