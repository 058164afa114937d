-- The complete assign receipts that the service answered with success.
SELECT * FROM api_receipts
WHERE endpoint = 'assign' AND http_status BETWEEN 200 AND 299
  AND plan_date IS NOT NULL AND product_id IS NOT NULL AND driver_id IS NOT NULL
