WITH errors AS (
    SELECT base, unnest(['base', 'trailing_mean', 'previous_label']) AS predictor,
           unnest([base, deliveries_mean_7, previous_label]) - target_capacity AS miss
    FROM {{history_samples}}
)
SELECT predictor, base, count(*) AS samples, avg(abs(miss)) AS mae, avg(miss * miss) AS mse,
       count(*) FILTER (miss > 0) AS over_target
FROM errors WHERE miss IS NOT NULL GROUP BY ALL
