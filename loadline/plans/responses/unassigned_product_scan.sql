WITH listings AS (
    SELECT run_id, unnest(records) AS record, generate_subscripts(records, 1) AS product_seq
    FROM (SELECT run_id, json_extract(answer, '$.data[*]') AS records FROM {{standing_responses}}
          WHERE endpoint = 'products')
)
SELECT run_id, product_seq, product_id, address, {{district_of_address}} AS district
FROM listings, LATERAL {{fields_of_record}}
