WITH couriers AS (
    SELECT driver_id, 2 * sum(base) AS allowed, flatten(list(districts)) AS districts
    FROM {{fleet_entries}} GROUP BY driver_id
), homes AS (
    SELECT product_id, arg_min(district, product_seq) AS district FROM {{pool_slots}} GROUP BY product_id
)
SELECT driver_id, count(*) AS accepted, count(*) - count(district) AS unknown_parcels,
       count(district) - count(*) FILTER (list_contains(districts, district)) AS outside_districts,
       coalesce(any_value(allowed), 0)::BIGINT AS safety_limit,
       accepted <= safety_limit AND unknown_parcels = 0 AND outside_districts = 0 AS compliant
FROM {{latest_plan_pairs}} LEFT JOIN homes USING (product_id) LEFT JOIN couriers USING (driver_id)
GROUP BY driver_id
