SELECT 'loaded' AS phase, coalesce(sum(event_count), 0)::BIGINT AS events, coalesce(sum(total), 0) AS "value",
       count(*) AS buckets
FROM {{merged_rollups}}
UNION ALL
SELECT 'reset', 0, 0, 0
UNION ALL
SELECT unnest(['replayed', 'replayed_again']), coalesce(sum(event_count), 0)::BIGINT, coalesce(sum(total), 0), count(*)
FROM {{log_rollups}}
