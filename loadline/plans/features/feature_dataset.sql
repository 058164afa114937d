SELECT record_id, driver_id, work_date, bmi, career_enc, finish1_enc, finish2_enc, finish3_enc,
       condition_enc, steps_mean_7, work_hours_mean_7, deliveries_mean_7, deliveries_std_7,
       target_capacity
FROM {{history_samples}}
