-- The feature rows that the forest can learn from.
SELECT * FROM {{feature_dataset}} WHERE COLUMNS(* EXCLUDE (work_date)) IS NOT NULL
