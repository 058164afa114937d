-- The valid listings of valid runs with their profile, base capacity and districts.
WITH joined AS (
    SELECT run_id, roster_seq, driver_id, if(list_contains(stated, 'career'), p.career, r.career) AS career,
           r.regions AS roster_regions, p.regions AS profile_regions,
           coalesce(nullif(p.residence, ''), r.residence) AS address,
           height, weight, work_duration_minutes
    FROM {{roster_scan}} r LEFT JOIN {{profile_scan}} p USING (run_id, driver_id)
    WHERE driver_id <> 0 AND run_id IN (SELECT run_id FROM {{run_validation}} WHERE ok)
)
SELECT *, {{base_of_career}} AS base, {{districts_of_entry}} AS districts
FROM (SELECT *, {{district_of_address}} AS home FROM joined)
