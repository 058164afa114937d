WITH sides AS (
    SELECT true AS trained, COLUMNS('bmi|_enc$|_7$')::DOUBLE FROM {{forest_samples}}
    UNION ALL
    SELECT false, COLUMNS('bmi|_enc$|_7$')::DOUBLE FROM {{serving_features}} WHERE has_health
    UNION ALL BY NAME
    SELECT NULL AS trained
)
SELECT feature,
       count(*) FILTER (trained) AS train_rows, avg(x) FILTER (trained) AS train_mean,
       stddev_samp(x) FILTER (trained) AS train_std,
       count(*) FILTER (NOT trained) AS serving_rows, avg(x) FILTER (NOT trained) AS serving_mean,
       stddev_samp(x) FILTER (NOT trained) AS serving_std
FROM sides UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (trained))))
GROUP BY feature
