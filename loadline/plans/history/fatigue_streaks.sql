WITH severe AS (
    SELECT *, work_date - 1 IS DISTINCT FROM
              lag(work_date) OVER (PARTITION BY driver_id ORDER BY work_date) AS starts
    FROM {{courier_days}} WHERE finish2 = '매우 그렇다'
), streaks AS (
    SELECT *, max(if(starts, work_date, NULL)) OVER (PARTITION BY driver_id ORDER BY work_date) AS first_date
    FROM severe
)
SELECT driver_id, first_date, max(work_date) AS last_date, count(*)::INT AS streak_days,
       sum(deliveries)::BIGINT AS deliveries
FROM streaks GROUP BY ALL HAVING count(*) >= 2
