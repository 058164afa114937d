-- The record that arrived last for each courier and date.
SELECT * FROM {{finite_history}}
WHERE driver_id IS NOT NULL AND work_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY driver_id, work_date ORDER BY record_id DESC) = 1
