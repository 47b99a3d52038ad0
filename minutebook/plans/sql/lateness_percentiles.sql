WITH delays AS (
    SELECT coalesce(tenant_id, 'demo') AS tenant, epoch_us(arrived_at) - epoch_us(occurred_at) AS delay
    FROM {{first_deliveries}}
), ranked AS (
    SELECT *, count(*) OVER (PARTITION BY tenant ORDER BY delay) AS at_or_below,
           count(*) OVER (PARTITION BY tenant) AS events
    FROM delays
)
SELECT tenant AS tenant_id, count(*) AS event_count, count(*) FILTER (delay < 0) AS ahead_count,
       min(delay) FILTER (100 * at_or_below >= 50 * events) AS p50_us,
       min(delay) FILTER (100 * at_or_below >= 95 * events) AS p95_us,
       min(delay) FILTER (100 * at_or_below >= 99 * events) AS p99_us, max(delay) AS max_us
FROM ranked
GROUP BY ALL
