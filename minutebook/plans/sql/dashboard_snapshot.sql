WITH ends AS (
    SELECT partition_id, last(end_offset ORDER BY probed_at, end_offset) AS end_offset
    FROM offset_probes
    WHERE topic = 'usage.live' AND end_offset IS NOT NULL AND probed_at <= TIMESTAMPTZ '2026-03-02 15:20:30+00'
    GROUP BY ALL
), positions AS (
    SELECT partition_id, last(committed_offset ORDER BY committed_at, commit_id) AS committed_offset
    FROM offset_commits
    WHERE topic = 'usage.live' AND consumer_group = 'rollup-main'
      AND committed_at <= TIMESTAMPTZ '2026-03-02 15:20:30+00'
    GROUP BY ALL
), leaders AS (
    SELECT event_type, sum(event_count)::BIGINT AS event_count, sum(total) AS total
    FROM stored_rollups
    GROUP BY ALL
    ORDER BY 2 DESC, 1
    LIMIT 8
)
SELECT coalesce(sum(event_count), 0)::BIGINT AS events, coalesce(sum(total), 0) AS "value", count(*) AS buckets,
       (SELECT coalesce(sum(greatest(end_offset - greatest(committed_offset, 0), 0)), 0)::BIGINT
        FROM ends LEFT JOIN positions USING (partition_id)) AS "lag",
       (SELECT coalesce(list(leaders ORDER BY event_count DESC, event_type), []) FROM leaders) AS top,
       coalesce(list(rollups ORDER BY bucket, event_type) FILTER (bucket >= '2026-03-02T14:50:30'), []) AS recent
FROM {{merged_rollups}} AS rollups
