SELECT coalesce(sum(event_count), 0)::BIGINT AS events, coalesce(sum(total), 0) AS "value", count(*) AS buckets
FROM {{merged_rollups}}
