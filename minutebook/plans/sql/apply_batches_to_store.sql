SELECT bucket, event_type, sum(event_count)::BIGINT AS event_count, sum(total) AS total, sum(added)::BIGINT AS added
FROM (
    SELECT bucket, event_type, event_count, total, 0 AS added FROM stored_rollups
    UNION ALL
    SELECT bucket, event_type, 1, coalesce("value", 0), 1
    FROM {{first_deliveries}} ANTI JOIN processed_events USING (event_id)
)
GROUP BY ALL
