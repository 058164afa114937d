SELECT * EXCLUDE (seq) FROM {{recent_workload}}
