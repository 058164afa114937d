WITH clamped AS (
    SELECT record_id, driver_id, work_date, base,
           if(steps < 2000, 2000, steps) AS steps,
           CASE WHEN work_hours < 2 THEN 2 WHEN work_hours > 10 THEN 10 ELSE work_hours END AS work_hours,
           if(deliveries < 4, 4, deliveries) AS deliveries
    FROM {{finite_history}}
), answers AS (
    SELECT record_id,
           CASE WHEN deliveries < 0.8e0 * base THEN '적었다'
                WHEN deliveries > 1.2e0 * base THEN '많았다' ELSE '비슷했다' END AS finish1,
           CASE WHEN work_hours > 7 OR deliveries > 1.3e0 * base THEN '매우 그렇다'
                WHEN work_hours > 5 THEN '약간 그렇다' ELSE '전혀 아니다' END AS finish2,
           CASE WHEN finish2 = '매우 그렇다' THEN '적게'
                WHEN finish1 = '적었다' AND finish2 = '전혀 아니다' THEN '더 많이'
                ELSE '평소대로' END AS finish3,
           if(finish2 = '매우 그렇다', '불안', '좋음') AS condition_status,
           greatest(4, trunc(deliveries * CASE finish3 WHEN '적게' THEN 0.7e0 WHEN '더 많이' THEN 1.2e0
                                                       ELSE 1 END))::BIGINT AS capacity_label
    FROM clamped WHERE deliveries IS NOT NULL AND work_hours IS NOT NULL
)
SELECT * EXCLUDE (base) FROM clamped LEFT JOIN answers USING (record_id)
