WITH health AS (
    SELECT * REPLACE (if(isfinite(step), step, NULL) AS step,
                      if(isfinite(heart_rate), heart_rate, NULL) AS heart_rate)
    FROM driver_health
), today AS (
    SELECT entries.*,
           coalesce(step::TEXT, heart_rate::TEXT, finish1, finish2, finish3, condition_status) IS NOT NULL
               AS has_health,
           coalesce(step, 8000) AS step, coalesce(heart_rate, 80) AS heart_rate,
           coalesce(finish1, '비슷했다') AS finish1, coalesce(finish2, '전혀 아니다') AS finish2,
           coalesce(finish3, '평소대로') AS finish3, coalesce(condition_status, '좋음') AS condition_status
    FROM {{fleet_entries}} entries LEFT JOIN health USING (driver_id)
)
SELECT roster_seq, driver_id, base, has_health, features.*
FROM today, LATERAL {{features_of_today}} features
