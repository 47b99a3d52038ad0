WITH minutes AS (
    SELECT bucket, false AS all_types, event_type, event_count AS events, total AS amount FROM {{merged_rollups}}
    UNION ALL
    SELECT bucket, true, '', sum(event_count), sum(total) FROM stored_rollups GROUP BY bucket
)
SELECT grain, period, all_types, event_type, sum(events)::BIGINT AS event_count, sum(amount) AS total,
       count(DISTINCT bucket) AS active_minutes, max(events)::BIGINT AS peak_minute_count
FROM (
    SELECT *, unnest(['hour', 'day', 'all']) AS grain, unnest([bucket[:13], bucket[:10], 'all']) AS period FROM minutes
)
GROUP BY ALL
