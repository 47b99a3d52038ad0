-- The stored rollups with their shards added up.
SELECT bucket, event_type, sum(event_count)::BIGINT AS event_count, sum(total) AS total
FROM stored_rollups
GROUP BY ALL
