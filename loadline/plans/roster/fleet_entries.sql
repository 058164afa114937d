-- The valid roster rows with their profile, base capacity and districts.
WITH joined AS (
    SELECT roster_seq, driver_id, p.driver_id IS NOT NULL AS has_profile,
           r.career AS roster_career, p.career AS profile_career, coalesce(p.career, r.career) AS career,
           r.regions AS roster_regions, p.regions AS profile_regions,
           coalesce(nullif(p.residence, ''), r.residence) AS address,
           height, weight, work_duration_minutes
    FROM roster r LEFT JOIN driver_profiles p USING (driver_id) WHERE driver_id <> 0
)
SELECT *, {{base_of_career}} AS base, {{districts_of_entry}} AS districts
FROM (SELECT *, {{district_of_address}} AS home FROM joined)
