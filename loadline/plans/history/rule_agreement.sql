WITH pairs AS (
    SELECT unnest(['finish1', 'finish2', 'finish3', 'condition_status']) AS question,
           unnest([r.finish1, r.finish2, r.finish3, r.condition_status]) AS derived,
           unnest([h.finish1, h.finish2, h.finish3, h.condition_status]) AS answer,
           unnest([['적었다', '비슷했다', '많았다'], ['전혀 아니다', '약간 그렇다', '매우 그렇다'],
                   ['적게', '평소대로', '더 많이'], ['위험', '불안', '좋음']]) AS choices
    FROM {{label_and_export_history}} r JOIN driver_history h USING (record_id)
), counted AS (
    SELECT question, derived,
           CASE WHEN answer IS NULL THEN 'missing'
                WHEN list_contains(choices, answer) THEN answer ELSE 'other' END AS reported,
           count(*) AS records
    FROM pairs WHERE derived IS NOT NULL GROUP BY ALL
)
SELECT *, records / sum(records) OVER (PARTITION BY question, derived) AS share FROM counted
