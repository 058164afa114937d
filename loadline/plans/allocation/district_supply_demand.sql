WITH covering AS (
    SELECT district, count(*) AS entries, sum(base) AS capacity, sum(base) FILTER (pref = 1) AS first_choice
    FROM {{driver_districts}} JOIN {{fleet_entries}} USING (roster_seq) GROUP BY district
), handed_out AS (
    SELECT district, count(*) AS taken FROM {{capacity_allocation}} GROUP BY district
)
SELECT district, coalesce(parcels, 0) AS parcels, coalesce(entries, 0) AS entries,
       coalesce(capacity, 0)::BIGINT AS covering_capacity,
       coalesce(first_choice, 0)::BIGINT AS first_choice_capacity,
       coalesce(taken, 0) AS assigned, coalesce(parcels, 0) - assigned AS leftover,
       assigned / parcels AS fill_rate
FROM {{district_pools}} FULL JOIN covering USING (district) LEFT JOIN handed_out USING (district)
