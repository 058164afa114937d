WITH days AS (
    SELECT *, {{base_of_career}} AS base,
           CASE WHEN finish2 = '매우 그렇다' THEN 1
                WHEN finish2 IN ('전혀 아니다', '약간 그렇다') THEN 0 END AS severe
    FROM {{courier_days}}
)
SELECT today.base, least(today.deliveries::BIGINT * 10 // today.base * 10, 200)::INT AS load_pct,
       count(*) AS driver_days, count(*) FILTER (today.condition_status = '위험') AS danger_days,
       count(today.severe) AS answered_days, avg(today.severe) AS severe_rate,
       count(tomorrow.severe) AS next_answered_days, avg(tomorrow.severe) AS next_severe_rate
FROM days today
LEFT JOIN days tomorrow
    ON tomorrow.driver_id = today.driver_id AND tomorrow.work_date = today.work_date + 1
WHERE today.deliveries >= 0
GROUP BY ALL
