WITH RECURSIVE covered AS MATERIALIZED (
    SELECT roster_seq, pref, district, base
    FROM {{driver_districts}} JOIN {{fleet_entries}} USING (roster_seq)
), places AS MATERIALIZED (
    SELECT district, count(*) FILTER (pref = 1) AS entries, any_value(parcels) AS parcels,
           sum(base) FILTER (pref = 1) AS capacity
    FROM covered FULL JOIN {{district_pools}} USING (district) GROUP BY district
), links AS MATERIALIZED (
    SELECT DISTINCT a.district AS near, b.district AS far FROM covered a JOIN covered b USING (roster_seq)
), reach AS (
    SELECT district, district AS near FROM places
    UNION
    SELECT district, far FROM reach JOIN links USING (near)
)
SELECT district, zone_name, count(*) OVER members AS zone_districts,
       sum(entries) OVER members::BIGINT AS zone_entries,
       coalesce(sum(parcels) OVER members, 0)::BIGINT AS zone_parcels,
       coalesce(sum(capacity) OVER members, 0)::BIGINT AS zone_capacity
FROM places JOIN (SELECT district, min(near) AS zone_name FROM reach GROUP BY district) USING (district)
WINDOW members AS (PARTITION BY zone_name)
