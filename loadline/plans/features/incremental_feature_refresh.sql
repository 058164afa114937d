WITH cutoff AS (
    SELECT max(received_at)::DATE - 6 FROM driver_history
), stored_rows AS (
    SELECT record_id FROM driver_history WHERE received_at < (FROM cutoff)
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY work_date NULLS LAST, record_id) > 7
)
SELECT record_id, driver_id, work_date,
       if(stored_rows.record_id IS NULL, 'insert', 'update') AS outcome,
       bmi, career_enc, finish1_enc, finish2_enc, finish3_enc, condition_enc, steps_mean_7,
       work_hours_mean_7, deliveries_mean_7, deliveries_std_7, target_capacity
FROM {{history_samples}} LEFT JOIN stored_rows USING (record_id)
WHERE stored_rows.record_id IS NULL OR window_received_at >= (FROM cutoff)
