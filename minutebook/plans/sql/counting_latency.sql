WITH waits AS (
    SELECT date_trunc('hour', arrived_at) AS "hour", epoch_us(written_at) - epoch_us(arrived_at) AS wait
    FROM {{first_deliveries}}
    LEFT JOIN (
        SELECT batch_id, min(started_at) AS written_at
        FROM batch_attempts
        WHERE outcome IN ('ok', 'failed_after_commit')
        GROUP BY ALL
    ) USING (batch_id)
), ranked AS (
    SELECT *, count(wait) OVER (PARTITION BY "hour" ORDER BY wait) AS at_or_below,
           count(wait) OVER (PARTITION BY "hour") AS written
    FROM waits
)
SELECT "hour", count(*) AS event_count, count(*) - count(wait) AS unwritten,
       min(wait) FILTER (100 * at_or_below >= 50 * written) AS p50_us,
       min(wait) FILTER (100 * at_or_below >= 99 * written) AS p99_us, max(wait) AS max_us
FROM ranked
GROUP BY ALL
