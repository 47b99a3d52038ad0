WITH logged AS MATERIALIZED (FROM {{decoded_messages}}), corrected AS (
    SELECT topic, partition_id, log_offset, appended_at, msg_key, fixes.payload
    FROM logged JOIN dead_letter_fixes AS fixes USING (topic, partition_id, log_offset)
    WHERE reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, partition_id, log_offset ORDER BY submitted_at DESC, fix_id DESC) = 1
), mended AS (
    WITH log_messages AS (FROM corrected) FROM {{decoded_messages}}
), counted AS (
    FROM (SELECT *, false AS is_fix FROM logged UNION ALL SELECT *, true FROM mended)
    WHERE is_usable
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY is_fix, appended_at, topic, partition_id, log_offset) = 1
)
SELECT bucket, event_type, count(*) AS event_count, coalesce(sum("value"), 0) AS total,
       count(*) FILTER (is_fix) AS redriven
FROM counted
GROUP BY ALL
