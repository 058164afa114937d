WITH today AS (
    SELECT entries.*, coalesce(h.has_health, false) AS has_health,
           coalesce(step, 8000) AS step, coalesce(heart_rate, 80) AS heart_rate,
           if(h.has_health IS NULL, '비슷했다', finish1) AS finish1,
           if(h.has_health IS NULL, '전혀 아니다', finish2) AS finish2,
           if(h.has_health IS NULL, '평소대로', finish3) AS finish3,
           if(h.has_health IS NULL, '좋음', condition_status) AS condition_status
    FROM {{run_entries}} entries LEFT JOIN {{health_scan}} h USING (run_id, driver_id)
)
SELECT run_id, roster_seq, driver_id, base, has_health, features.*
FROM today, LATERAL {{features_of_today}} features
