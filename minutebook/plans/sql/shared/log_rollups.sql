-- The rollups of the whole log, each id by its first usable message.
SELECT bucket, event_type, count(*) AS event_count, coalesce(sum("value"), 0) AS total
FROM (
    SELECT * FROM {{decoded_messages}}
    WHERE is_usable
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY appended_at, topic, partition_id, log_offset) = 1
)
GROUP BY ALL
