SELECT plan_date, product_id, list(DISTINCT driver_id ORDER BY driver_id) AS driver_ids,
       first(driver_id ORDER BY sent_at, receipt_id) AS first_driver_id, min(sent_at) AS first_sent_at
FROM {{accepted_assignments}} GROUP BY ALL HAVING count(DISTINCT driver_id) > 1
