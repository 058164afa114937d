WITH channels AS (
    SELECT record_id, unnest(['steps', 'avg_hr', 'work_hours', 'deliveries']) AS channel,
           unnest([[reading[place] FOR reading IN seq] FOR place IN [1, 2, 3, 4]]) AS series
    FROM {{sequence_dataset}}
), measured AS (
    SELECT *, list_count(series)::INT AS observed, list_avg(series) AS window_mean,
           sqrt(list_var_pop(series) + 1e-5) AS window_scale
    FROM channels
)
SELECT * EXCLUDE (series), [(x - window_mean) / window_scale FOR x IN series] AS patches FROM measured
