SELECT consumer_group, topic, partition_id, count(*) FILTER (is_pending) AS pending,
       coalesce(sum(strlen(payload)) FILTER (is_pending), 0)::BIGINT AS pending_bytes,
       min(appended_at) FILTER (is_pending) AS oldest_pending_at,
       (SELECT epoch_us(max(appended_at)) FROM log_messages) - epoch_us(oldest_pending_at) AS age_us
FROM (
    SELECT *, log_offset >= coalesce(committed_offset, 0) AS is_pending
    FROM (SELECT DISTINCT * FROM log_messages)
    JOIN (SELECT DISTINCT consumer_group, topic FROM offset_commits) USING (topic)
    LEFT JOIN {{group_positions}} USING (consumer_group, topic, partition_id)
)
GROUP BY consumer_group, topic, partition_id
