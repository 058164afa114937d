SELECT row_id, upload_id, count(DISTINCT receipt_id) AS attempts,
       last(http_status ORDER BY sent_at, receipt_id) AS last_status,
       product_name, recipient_name, recipient_phone_number, address, detail_address, postal_code
FROM workbook_rows LEFT JOIN (FROM api_receipts WHERE endpoint = 'create') USING (row_id)
GROUP BY ALL HAVING count(*) FILTER (http_status BETWEEN 200 AND 299) = 0
