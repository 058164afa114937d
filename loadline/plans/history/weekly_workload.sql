WITH weeks AS (
    SELECT driver_id, date_trunc('week', work_date)::DATE AS week_start, count(*)::INT AS days_worked,
           sum(deliveries)::BIGINT AS deliveries, sum(work_hours) AS work_hours, avg(avg_hr) AS mean_hr,
           (count(*) FILTER (finish2 = '매우 그렇다'))::INT AS severe_days
    FROM {{courier_days}} GROUP BY ALL
)
SELECT this.*, this.deliveries - previous.deliveries AS deliveries_change
FROM weeks this
LEFT JOIN weeks previous
    ON previous.driver_id = this.driver_id AND previous.week_start = this.week_start - 7
