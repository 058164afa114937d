-- The known keys of the enclosing row's JSON record, each null unless it has the expected type.
SELECT integers[1] AS listed_driver_id, integers[2] AS product_id,
       numbers[1] AS height, numbers[2] AS weight, numbers[3] AS work_duration_minutes,
       numbers[4] AS step, numbers[5] AS heart_rate,
       texts[1] AS career, texts[2] AS residence, texts[3] AS address, texts[4] AS finish1,
       texts[5] AS finish2, texts[6] AS finish3, texts[7] AS condition_status, regions, keys
FROM (
    SELECT [if(json_type(record, key) IN ('BIGINT', 'UBIGINT'), try_cast(record ->> key AS BIGINT), NULL)
            FOR key IN ['$.driverId', '$.productId']] AS integers,
           [if(json_type(record, key) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
               try_cast(record ->> key AS DOUBLE), NULL)
            FOR key IN ['$.height', '$.weight', '$.workDurationMinutes', '$.step', '$.heartRate']] AS numbers,
           [if(json_type(record, key) = 'VARCHAR', record ->> key, NULL)
            FOR key IN ['$.career', '$.residence', '$.address', '$.finish1', '$.finish2', '$.finish3',
                        '$.conditionStatus']] AS texts,
           if(json_type(record, '$.regions') = 'ARRAY',
              [(name ->> '$') FOR name IN json_extract(record, '$.regions[*]')
               IF json_type(name) = 'VARCHAR'], NULL) AS regions,
           coalesce(json_keys(record), []) AS keys
)
