WITH staged AS (
    SELECT *, EXISTS (FROM api_receipts r
                      WHERE endpoint = 'create' AND r.row_id = w.row_id
                        AND http_status BETWEEN 200 AND 299) AS created
    FROM workbook_rows w
)
SELECT row_id, upload_id, first_value(row_id) OVER copies AS first_row_id,
       upload_id = first_value(upload_id) OVER copies AS same_upload,
       created AND sum(created::INT) OVER copies > 1 AS created_twice
FROM staged
WINDOW copies AS (PARTITION BY product_name, recipient_name, recipient_phone_number, address,
                               detail_address, postal_code ORDER BY row_id)
QUALIFY row_id > first_row_id
