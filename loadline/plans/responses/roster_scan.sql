WITH listings AS (
    SELECT run_id, page_no, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM (SELECT *, json_extract(answer, '$.data.data[*]') AS records
          FROM {{standing_responses}} JOIN {{run_validation}} USING (run_id)
          WHERE page_no BETWEEN 1 AND last_page)
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY page_no, place) AS roster_seq, page_no,
       listed_driver_id AS driver_id, career, regions, residence
FROM listings, LATERAL {{fields_of_record}}
