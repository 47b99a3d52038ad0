WITH batched AS (
    SELECT *, (row_number() OVER (PARTITION BY topic, partition_id ORDER BY log_offset) - 1) // 500 AS batch
    FROM {{decoded_messages}}
), marked AS (
    SELECT *, min(batch) FILTER (reason IS NOT NULL) OVER (PARTITION BY topic, partition_id) AS failing FROM batched
)
SELECT topic, partition_id, count(reason) AS poison_messages,
       min(log_offset) FILTER (reason IS NOT NULL) AS poison_offset,
       min(log_offset) FILTER (batch = failing) AS resume_offset,
       count(DISTINCT event_id) FILTER (is_usable AND (failing IS NULL OR batch < failing)) AS counted,
       count(*) FILTER (is_usable AND batch >= failing) AS blocked
FROM marked
GROUP BY ALL
