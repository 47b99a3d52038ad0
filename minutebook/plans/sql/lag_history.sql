WITH polls AS (
    SELECT topic, partition_id, probed_at,
           last_value(max(end_offset) IGNORE NULLS) OVER (PARTITION BY topic, partition_id ORDER BY probed_at) AS known
    FROM offset_probes
    GROUP BY topic, partition_id, probed_at
), moves AS (
    SELECT consumer_group, topic, partition_id, committed_at AS probed_at,
           arg_max(committed_offset, commit_id) AS committed_offset
    FROM offset_commits
    GROUP BY ALL
)
SELECT consumer_group, topic, partition_id, probed_at, known AS end_offset, committed_offset,
       greatest(known - greatest(committed_offset, 0), 0) AS "lag"
FROM polls
JOIN (SELECT DISTINCT consumer_group, topic FROM offset_commits) USING (topic)
ASOF LEFT JOIN moves USING (consumer_group, topic, partition_id, probed_at)
WHERE known IS NOT NULL
