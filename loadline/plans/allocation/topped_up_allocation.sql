WITH early AS MATERIALIZED {{early_parcels}}, unmoved AS MATERIALIZED {{early_allocation}}, waiting AS (
    SELECT * FROM early ANTI JOIN unmoved USING (product_seq)
    UNION ALL
    SELECT (SELECT coalesce(max(product_seq), 0) FROM early) + row_number() OVER (ORDER BY product_seq),
           product_id, district
    FROM {{pool_slots}} ANTI JOIN early USING (product_id)
), turns AS (
    SELECT 0 AS plan, 1 AS lap, roster_seq, driver_id, districts,
           base - coalesce(held, 0) AS capacity
    FROM {{fleet_entries}}
    LEFT JOIN (SELECT roster_seq, count(*) AS held FROM unmoved GROUP BY ALL) USING (roster_seq)
), slots AS (
    SELECT 0 AS plan, *, row_number() OVER (PARTITION BY district ORDER BY product_seq) AS slot
    FROM waiting
)
SELECT *, true AS kept FROM unmoved
UNION ALL
SELECT product_seq, product_id, district, roster_seq, driver_id, false FROM {{taken_in_turn}}
