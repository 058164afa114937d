WITH checked AS (
    SELECT roster_seq, e.driver_id,
           roster_seq > min(roster_seq) OVER (PARTITION BY e.driver_id) AS repeated_driver,
           NOT has_profile AS no_profile,
           NOT has_health AS no_health,
           len(districts) = 0 AS no_district,
           career IS NULL OR career NOT IN ('beginner', '초보자', '초보', 'experienced', '경력자', '경력',
                                            'expert', '숙련자', '숙련') AS unknown_career,
           roster_career IS NOT NULL
               AND e.base <> (SELECT {{base_of_career}} FROM (SELECT roster_career AS career))
               AS career_conflict
    FROM {{fleet_entries}} e JOIN {{serving_features}} USING (roster_seq)
)
SELECT roster_seq, driver_id, problem
FROM checked UNPIVOT (applies FOR problem IN (COLUMNS(* EXCLUDE (roster_seq, driver_id))))
WHERE applies
UNION ALL
SELECT roster_seq, driver_id, 'invalid_id' FROM roster WHERE coalesce(driver_id, 0) = 0
