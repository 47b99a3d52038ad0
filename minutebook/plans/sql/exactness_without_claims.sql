WITH written AS (
    SELECT "value",
           row_number() OVER (PARTITION BY event_id ORDER BY seq, attempt_id) = 1 AS first_of_all,
           row_number() OVER (PARTITION BY event_id, attempt_id ORDER BY seq) = 1 AS first_of_write
    FROM event_deliveries JOIN batch_attempts USING (batch_id)
    WHERE outcome IN ('ok', 'failed_after_commit')
), guards AS (
    SELECT 'full' AS guard, count(*) AS counted, sum("value") AS amount FROM written WHERE first_of_all
    UNION ALL
    SELECT 'in_batch_only', count(*), sum("value") FROM written WHERE first_of_write
    UNION ALL
    SELECT 'none', count(*), sum("value") FROM written
)
SELECT guard, counted, coalesce(amount, 0) AS counted_value,
       counted - (SELECT counted FROM guards WHERE guard = 'full') AS drift,
       counted = (SELECT counted FROM guards WHERE guard = 'full') AS passed
FROM guards
