WITH standing AS {{standing_responses}}, pages AS (
    SELECT run_id, page_no,
           if(json_type(answer, '$.data.totalPages') IN ('BIGINT', 'UBIGINT'),
              try_cast(answer ->> '$.data.totalPages' AS HUGEINT), 1) AS total_pages
    FROM standing WHERE usable AND page_no >= 1
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY page_no) = page_no
)
SELECT run_id, count(usable) AS requests, count(*) FILTER (NOT usable) AS failed, last_page,
       failed = 0 AND last_page IS NOT NULL AS ok
FROM (SELECT DISTINCT run_id FROM api_responses)
LEFT JOIN standing USING (run_id)
LEFT JOIN (SELECT run_id, min(page_no) AS last_page FROM pages WHERE page_no >= total_pages GROUP BY ALL)
    USING (run_id)
GROUP BY run_id, last_page
