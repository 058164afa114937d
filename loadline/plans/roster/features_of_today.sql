-- Both models' inputs for the enclosing row, which has a profile and health values with defaults.
SELECT finish3 AS wish,
       if(isfinite(height) AND isfinite(weight) AND height <> 0 AND weight <> 0,
          weight / pow(nullif(height, 0) / 100, 2), 23) AS bmi,
       codes.*, step AS steps_mean_7, hours AS work_hours_mean_7,
       15e0 AS deliveries_mean_7, 2e0 AS deliveries_std_7,
       repeat([[step, heart_rate, hours, 15]], 7) AS seq
FROM {{codes_of_row}} codes,
     (SELECT if(isfinite(work_duration_minutes) AND work_duration_minutes <> 0,
                work_duration_minutes / 60, 4) AS hours)
