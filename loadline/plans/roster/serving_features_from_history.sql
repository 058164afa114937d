SELECT roster_seq, driver_id, h.driver_id IS NOT NULL AS from_history,
       coalesce(h.steps_mean_7, s.steps_mean_7) AS steps_mean_7,
       coalesce(h.work_hours_mean_7, s.work_hours_mean_7) AS work_hours_mean_7,
       coalesce(h.deliveries_mean_7, s.deliveries_mean_7) AS deliveries_mean_7,
       coalesce(h.deliveries_std_7, s.deliveries_std_7) AS deliveries_std_7,
       [[coalesce(h.seq[i][j], s.seq[i][j]) FOR j IN range(1, 5)] FOR i IN range(1, 8)] AS seq,
       coalesce(h.seq[7][4], 10)::INT AS today_deliveries
FROM {{serving_features}} s
LEFT JOIN (FROM {{recent_workload}} WHERE records >= 7) h USING (driver_id)
