WITH scenarios AS (
    SELECT base, target_capacity, least(base, deliveries_mean_7) AS estimate,
           CASE WHEN finish3 IN ('적게', 'less') THEN 'less'
                WHEN finish3 IN ('더 많이', 'more') THEN 'more' ELSE 'usual' END AS wish_group,
           unnest(['placeholder', 'actual']) AS scenario, unnest([10, deliveries::BIGINT]) AS delivered
    FROM {{history_samples}}
    WHERE target_capacity IS NOT NULL AND deliveries_mean_7 IS NOT NULL AND deliveries IS NOT NULL
), capacities AS (
    SELECT *, CASE wish_group WHEN 'less' THEN least(estimate, delivered - 3, base - 3)
                              WHEN 'more' THEN least(1.2e0 * estimate, 2 * base)
                              ELSE estimate END AS adjusted,
           least(greatest(round_even(adjusted, 0), 4), 2 * base) AS capacity
    FROM scenarios
)
SELECT scenario, base, wish_group, count(*) AS samples, sum(capacity)::BIGINT AS total_capacity,
       avg(abs(capacity - target_capacity)) AS mae,
       count(*) FILTER (capacity > target_capacity) AS over_target
FROM capacities GROUP BY ALL
