WITH listed AS (
    SELECT roster_seq, driver_id, generate_subscripts(districts, 1)::INT AS pref,
           unnest(districts) AS district
    FROM {{fleet_entries}}
)
SELECT listed.*, coalesce(parcels, 0) AS pool_size
FROM listed LEFT JOIN {{district_pools}} USING (district)
