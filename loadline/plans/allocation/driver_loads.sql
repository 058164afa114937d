SELECT roster_seq, driver_id, base AS capacity, count(*)::INT AS parcels,
       count(DISTINCT district)::INT AS districts_used, count(*) / base AS utilisation,
       list(product_id ORDER BY pref, slot) AS product_ids
FROM {{capacity_allocation}} JOIN {{fleet_entries}} USING (roster_seq, driver_id)
GROUP BY roster_seq, driver_id, base
