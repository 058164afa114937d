SELECT *, (forest_samples + 4) // 5 AS forest_validation, sequence_samples // 5 AS sequence_validation
FROM (
    SELECT count(*) AS history_rows, count(DISTINCT driver_id) AS drivers,
           (SELECT count(driver_id)
            FROM (SELECT driver_id FROM driver_history GROUP BY ALL HAVING count(*) <= 7)) AS short_drivers,
           (SELECT count(*) FROM {{feature_dataset}}) AS samples,
           (SELECT count(*) FROM {{forest_samples}}) AS forest_samples,
           (SELECT count(*) FROM {{sequence_samples}}) AS sequence_samples
    FROM driver_history
)
