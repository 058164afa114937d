-- The history with null in place of non-finite numbers, and each row's base capacity.
SELECT * REPLACE (if(isfinite(height), height, NULL) AS height,
                  if(isfinite(weight), weight, NULL) AS weight,
                  if(isfinite(work_hours), work_hours, NULL) AS work_hours),
       {{base_of_career}} AS base
FROM driver_history
