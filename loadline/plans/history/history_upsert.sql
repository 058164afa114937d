WITH candidates AS (
    SELECT *, false AS uploaded FROM {{finite_history}}
    UNION ALL BY NAME
    SELECT loaded.*, uploaded_at, true AS uploaded
    FROM {{history_csv_load}} loaded JOIN history_files USING (file_id)
    WHERE status = 'ok'
)
SELECT driver_id, work_date, career, height, weight, steps, avg_hr, work_hours, deliveries,
       finish1, finish2, finish3, condition_status, capacity_label,
       CASE WHEN NOT uploaded THEN 'keep'
            WHEN count(record_id) OVER (PARTITION BY driver_id, work_date) > 0 THEN 'update'
            ELSE 'insert' END AS outcome
FROM candidates
WHERE driver_id IS NOT NULL AND work_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY driver_id, work_date
    ORDER BY uploaded DESC, uploaded_at DESC, file_id DESC, line_no DESC, record_id DESC) = 1
