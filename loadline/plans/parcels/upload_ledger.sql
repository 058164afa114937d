WITH uploads AS (
    SELECT 'workbook' AS source, workbook_id AS file_id, file_name, uploaded_at, xlsx AS content
    FROM product_workbooks
    UNION ALL
    SELECT 'history', file_id, file_name, uploaded_at, encode(csv_text) FROM history_files
)
SELECT source, file_id, file_name, octet_length(content) AS size_bytes,
       lag(file_id) OVER (PARTITION BY source, file_name ORDER BY uploaded_at, file_id) AS previous_id,
       nullif(first(file_id) OVER (PARTITION BY source, content ORDER BY uploaded_at, file_id), file_id)
           AS copy_of,
       CASE WHEN row_number() OVER (
                PARTITION BY source, file_name, content ORDER BY uploaded_at, file_id) > 1 THEN 'repeat'
            WHEN previous_id IS NOT NULL THEN 'changed'
            WHEN copy_of IS NOT NULL THEN 'copy'
            ELSE 'new' END AS status
FROM uploads
