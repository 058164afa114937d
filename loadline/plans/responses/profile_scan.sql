SELECT run_id, driver_id, height, weight, career, work_duration_minutes, regions, residence,
       if(json_type(record) = 'OBJECT',
          [replace(key, 'workDurationMinutes', 'work_duration_minutes')
           FOR key IN ['height', 'weight', 'career', 'workDurationMinutes', 'regions', 'residence']
           IF list_contains(keys, key)], NULL) AS stated
FROM (SELECT *, json_extract(answer, '$.data') AS record FROM {{standing_responses}}
      WHERE endpoint = 'profile' AND usable), LATERAL {{fields_of_record}}
