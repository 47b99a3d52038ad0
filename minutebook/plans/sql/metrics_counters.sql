WITH handled AS (
    SELECT event_id
    FROM event_deliveries JOIN batch_attempts USING (batch_id)
    WHERE outcome IN ('ok', 'failed_after_commit')
)
SELECT 'events_ingested' AS metric, count(*) AS amount FROM {{accepted_events}}
UNION ALL
SELECT 'events_processed', count(DISTINCT event_id) FROM handled
UNION ALL
SELECT 'events_duplicate', count(*) - count(DISTINCT event_id) FROM handled
UNION ALL
SELECT 'batch_failures', count(*) FROM batch_attempts WHERE outcome <> 'ok'
UNION ALL
SELECT 'consumer_lag', coalesce(sum(greatest(end_offset - greatest(committed_offset, 0), 0)), 0)::BIGINT
FROM {{partition_ends}}
LEFT JOIN (SELECT * FROM {{group_positions}} WHERE consumer_group = 'rollup-main') USING (topic, partition_id)
WHERE topic = 'usage.live'
