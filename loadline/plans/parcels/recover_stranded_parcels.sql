WITH parcels AS (
    SELECT product_seq, product_id, {{district_of_address}} AS district, postal_code
    FROM unassigned_products
), covered AS (
    SELECT DISTINCT unnest(districts) AS district FROM {{fleet_entries}}
), tallies AS (
    SELECT postal_code, district AS postal_district, count(*) AS votes,
           sum(count(*)) OVER (PARTITION BY postal_code)::BIGINT AS evidence
    FROM parcels WHERE district <> '기타' AND postal_code <> '' GROUP BY postal_code, district
)
SELECT parcels.*, coalesce(codes.evidence, 0) AS evidence, postal_district, votes,
       CASE WHEN postal_district IS NULL THEN 'unresolved'
            WHEN postal_district IN (FROM covered) THEN 'recovered'
            ELSE 'no_driver' END AS outcome
FROM parcels
LEFT JOIN (SELECT DISTINCT postal_code, evidence FROM tallies) codes USING (postal_code)
LEFT JOIN (FROM tallies WHERE 2 * votes > evidence) majorities USING (postal_code)
WHERE district = '기타' OR district NOT IN (FROM covered)
