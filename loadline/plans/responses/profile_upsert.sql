WITH newest AS (
    SELECT driver_id, json_extract(if(json_valid(body), body, NULL), '$.data') AS record FROM api_responses
    WHERE endpoint = 'profile' AND driver_id IS NOT NULL AND http_status BETWEEN 200 AND 299
      AND json_type(record) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY response_id DESC) = 1
)
SELECT driver_id,
       if(list_contains(keys, 'height'), u.height, s.height) AS height,
       if(list_contains(keys, 'weight'), u.weight, s.weight) AS weight,
       if(list_contains(keys, 'career'), u.career, s.career) AS career,
       if(list_contains(keys, 'workDurationMinutes'), u.work_duration_minutes, s.work_duration_minutes)
           AS work_duration_minutes,
       if(list_contains(keys, 'regions'), u.regions, s.regions) AS regions,
       if(list_contains(keys, 'residence'), u.residence, s.residence) AS residence,
       CASE WHEN s.driver_id IS NULL THEN 'insert'
            WHEN u.driver_id IS NULL THEN 'keep' ELSE 'update' END AS outcome
FROM driver_profiles s FULL JOIN (FROM newest, LATERAL {{fields_of_record}}) u USING (driver_id)
