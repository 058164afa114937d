WITH requests AS (
    SELECT plan_date, product_id, driver_id, count(*) AS attempts,
           count(*) FILTER (http_status IS NULL) AS unanswered,
           last(http_status ORDER BY sent_at, receipt_id) AS last_status, max(sent_at) AS last_sent_at
    FROM (SELECT DISTINCT * FROM api_receipts)
    ANTI JOIN {{accepted_assignments}} USING (plan_date, product_id, driver_id)
    WHERE endpoint = 'assign'
      AND plan_date IS NOT NULL AND product_id IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE WHEN EXISTS (FROM {{accepted_assignments}} later
                         WHERE later.product_id = requests.product_id
                           AND later.plan_date >= requests.plan_date) THEN 'reassigned'
            WHEN product_id IN (SELECT product_id FROM unassigned_products) THEN 'waiting'
            ELSE 'untraced' END AS outcome
FROM requests
