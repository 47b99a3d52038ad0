SELECT bucket, event_type, sum(event_count)::BIGINT AS event_count, sum(total) AS total, count(*) AS shards
FROM stored_rollups
GROUP BY ALL
