WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY started_at, attempt_id) AS turn FROM batch_attempts
), marked AS (
    SELECT *, min(turn) FILTER (outcome <> 'ok') OVER (PARTITION BY batch_id) AS first_failure FROM numbered
)
SELECT batch_id, count(*) AS attempts, count(*) FILTER (outcome <> 'ok') AS failures,
       count(*) FILTER (outcome <> 'failed_before_commit') AS writes,
       (SELECT count(*) FROM event_deliveries AS sent WHERE sent.batch_id = marked.batch_id) AS deliveries,
       min(started_at) FILTER (outcome <> 'ok') AS first_failed_at,
       epoch_us(min(started_at) FILTER (outcome = 'ok' AND turn > first_failure)) - epoch_us(first_failed_at)
           AS recovery_us,
       last(error_text ORDER BY turn) FILTER (outcome <> 'ok') AS last_error
FROM marked
WHERE first_failure IS NOT NULL
GROUP BY batch_id
