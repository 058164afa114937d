SELECT record_id, driver_id, work_date, seq, target_capacity FROM {{history_samples}}
