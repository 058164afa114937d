WITH parsed AS (
    SELECT product_seq, {{district_of_address}} AS district,
           coalesce([word FOR word IN regexp_split_to_array(address, '[\pZ\t-\r\x85]')
                     IF ends_with(word, '구') AND word <> '구'][1], '기타') AS word_district
    FROM unassigned_products
)
SELECT district, word_district, count(*) AS parcels, min(product_seq) AS first_product_seq,
       district <> word_district AS differs
FROM parsed GROUP BY ALL
