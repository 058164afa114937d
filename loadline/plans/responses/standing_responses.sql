-- The last answer to each request, and its JSON if that is a successful object.
WITH requests AS (
    SELECT * REPLACE (if(endpoint = 'roster', page_no, NULL) AS page_no,
                      if(endpoint IN ('profile', 'health'), driver_id, NULL) AS driver_id),
           if(http_status BETWEEN 200 AND 299 AND json_valid(body) AND regexp_matches(body, '^\s*\{'),
              body, NULL) AS answer
    FROM api_responses
    WHERE endpoint = 'products' OR endpoint = 'roster' AND page_no IS NOT NULL
       OR endpoint IN ('profile', 'health') AND driver_id IS NOT NULL
)
SELECT *, answer IS NOT NULL OR http_status = 404 AND endpoint IN ('health', 'products') AS usable
FROM requests
QUALIFY row_number() OVER (PARTITION BY run_id, endpoint, page_no, driver_id ORDER BY response_id DESC) = 1
