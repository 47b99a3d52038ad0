WITH polls AS (
    SELECT topic, partition_id, probed_at, max(end_offset) AS end_offset
    FROM offset_probes
    WHERE end_offset IS NOT NULL
    GROUP BY ALL
), readings AS (
    SELECT consumer_group, topic, partition_id, probed_at,
           greatest(end_offset - greatest(arg_max(committed_offset, (committed_at, commit_id)), 0), 0) AS "lag",
           CASE WHEN "lag" = 0 THEN 'caught up' WHEN "lag" < 5000 THEN 'catching up' ELSE 'falling behind' END AS state
    FROM polls JOIN offset_commits USING (topic, partition_id)
    WHERE committed_at <= probed_at
    GROUP BY consumer_group, topic, partition_id, probed_at, end_offset
)
SELECT *, lag(state) OVER (PARTITION BY consumer_group, topic, partition_id ORDER BY probed_at) AS previous_state
FROM readings
QUALIFY state IS DISTINCT FROM previous_state
