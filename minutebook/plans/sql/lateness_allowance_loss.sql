WITH met AS (
    SELECT "minute", event_type,
           max(least(occurred_at, arrived_at)) OVER (
               ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS clock
    FROM {{first_deliveries}}
)
SELECT allowance_minutes, count("minute") AS dropped,
       dropped / greatest((SELECT count(*) FROM met), 1) AS dropped_share,
       count(DISTINCT ("minute", event_type)) FILTER ("minute" IS NOT NULL) AS buckets_affected
FROM (SELECT unnest([0, 1, 5, 15, 60, 360, 1440]) AS allowance_minutes)
LEFT JOIN met ON clock >= "minute" + to_minutes(1 + allowance_minutes)
GROUP BY allowance_minutes
