SELECT w.row_id, upload_id, count(sent_at) > 0 AS confirmed, min(sent_at) AS confirmed_at,
       (epoch_us(confirmed_at) - epoch_us(uploaded_at)) / 1e6 AS wait_seconds
FROM workbook_rows w
LEFT JOIN (FROM api_receipts WHERE endpoint = 'create' AND http_status BETWEEN 200 AND 299) r
    ON r.row_id = w.row_id AND sent_at BETWEEN uploaded_at AND uploaded_at + INTERVAL 15 MINUTE
GROUP BY w.row_id, upload_id, uploaded_at
