-- What was accepted of the last plan that sent any request.
SELECT DISTINCT product_id, driver_id FROM {{accepted_assignments}}
WHERE plan_date = (SELECT max(plan_date) FROM api_receipts WHERE endpoint = 'assign')
