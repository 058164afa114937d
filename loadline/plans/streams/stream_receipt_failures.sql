WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, sent_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM (SELECT DISTINCT * FROM api_receipts)
)
SELECT endpoint, window_start, count(*) AS receipts,
       count(*) - count(*) FILTER (http_status BETWEEN 200 AND 299) AS failures,
       count(*) - count(http_status) AS unanswered, failures / receipts AS failure_rate
FROM windowed GROUP BY endpoint, window_start
