SELECT driver_id, reported_at::DATE AS alert_date, min(reported_at) AS first_at,
       count(DISTINCT report_id) FILTER (condition_status = '위험') AS danger_reports,
       count(DISTINCT report_id) FILTER (finish2 = '매우 그렇다') AS fatigue_reports,
       min(roster_seq) AS roster_seq
FROM health_reports LEFT JOIN roster USING (driver_id)
WHERE reported_at IS NOT NULL AND (condition_status = '위험' OR finish2 = '매우 그렇다')
GROUP BY ALL
