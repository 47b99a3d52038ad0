-- Each group's latest commit per partition.
SELECT consumer_group, topic, partition_id, committed_offset
FROM offset_commits
QUALIFY row_number() OVER (
    PARTITION BY consumer_group, topic, partition_id ORDER BY committed_at DESC, commit_id DESC
) = 1
