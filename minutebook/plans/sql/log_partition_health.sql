WITH steps AS (
    SELECT topic, partition_id, log_offset, count(*) AS copies, coalesce(max(strlen(payload)), 0) AS size,
           coalesce(log_offset - lag(log_offset) OVER (PARTITION BY topic, partition_id ORDER BY log_offset) - 1, 0)
               AS gap
    FROM log_messages
    GROUP BY topic, partition_id, log_offset
)
SELECT topic, partition_id, min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS messages,
       sum(copies - 1)::BIGINT AS repeated_rows, count(*) FILTER (gap > 0) AS gaps,
       sum(gap)::BIGINT AS missing_offsets, max(gap) AS longest_gap, sum(size)::BIGINT AS payload_bytes,
       count(*) / avg(count(*)) OVER (PARTITION BY topic) AS load_ratio
FROM steps
GROUP BY topic, partition_id
