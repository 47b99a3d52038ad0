WITH theirs AS (
    SELECT topic, partition_id, last(committed_offset ORDER BY committed_at, commit_id) AS committed_offset
    FROM offset_commits
    WHERE consumer_group = 'rollup-main' AND committed_at <= TIMESTAMPTZ '2026-03-02 15:20:30+00'
    GROUP BY ALL
), placed AS (
    SELECT *, greatest(committed_offset, 0) AS start_offset, log_offset >= greatest(committed_offset, 0) AS is_read
    FROM {{decoded_messages}} LEFT JOIN theirs USING (topic, partition_id)
), judged AS (
    SELECT *, is_read AND is_usable AND event_id NOT IN (SELECT event_id FROM processed_events) AND row_number() OVER (
               PARTITION BY event_id, is_read, is_usable ORDER BY appended_at, topic, partition_id, log_offset
           ) = 1 AS is_new
    FROM placed
), figures AS (
    SELECT topic, partition_id, start_offset, greatest(max(log_offset) + 1, start_offset) AS next_offset,
           count(*) FILTER (is_new) AS inserted, coalesce(sum("value") FILTER (is_new), 0) AS inserted_value,
           count(*) FILTER (is_read AND is_usable AND NOT is_new) AS duplicates,
           count(*) FILTER (is_read AND NOT is_usable) AS skipped
    FROM judged
    GROUP BY topic, partition_id, start_offset
)
SELECT figures.*, end_offset - least(end_offset, start_offset) AS lag_before,
       end_offset - least(end_offset, next_offset) AS lag_after
FROM figures LEFT JOIN {{partition_ends}} USING (topic, partition_id)
