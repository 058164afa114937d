SELECT roster_seq, driver_id, base AS capacity, districts,
       if(len(districts) = 0, 'no_district', 'no_product') AS reason
FROM {{fleet_entries}} WHERE roster_seq NOT IN (SELECT roster_seq FROM {{capacity_allocation}})
