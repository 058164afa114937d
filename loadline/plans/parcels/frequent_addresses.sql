SELECT address, {{district_of_address}} AS district, parcels
FROM (
    SELECT address, count(*) AS parcels FROM unassigned_products WHERE address <> '' GROUP BY address
    QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
)
