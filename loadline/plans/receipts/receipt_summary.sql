SELECT endpoint, sent_at::DATE AS sent_date, http_status,
       if(json_type(answer, '$.statusCode') IN ('VARCHAR', 'BIGINT', 'UBIGINT'),
          answer ->> '$.statusCode', NULL) AS status_code,
       if(json_type(answer, '$.message') IN ('VARCHAR', 'BIGINT', 'UBIGINT'),
          answer ->> '$.message', NULL) AS message,
       count(DISTINCT receipt_id) AS receipts, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (SELECT *, if(json_valid(body), body, NULL) AS answer FROM api_receipts)
GROUP BY ALL
