SELECT run_id, driver_id,
       coalesce(step::TEXT, heart_rate::TEXT, finish1, finish2, finish3, condition_status) IS NOT NULL
           AS has_health,
       coalesce(step, 8000) AS step, coalesce(heart_rate, 80) AS heart_rate,
       if(list_contains(keys, 'finish1'), finish1, '비슷했다') AS finish1,
       if(list_contains(keys, 'finish2'), finish2, '전혀 아니다') AS finish2,
       if(list_contains(keys, 'finish3'), finish3, '평소대로') AS finish3,
       if(list_contains(keys, 'conditionStatus'), condition_status, '좋음') AS condition_status
FROM (SELECT *, json_extract(answer, '$.data') AS record FROM {{standing_responses}}
      WHERE endpoint = 'health' AND usable), LATERAL {{fields_of_record}}
