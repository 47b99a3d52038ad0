SELECT shard_id, coalesce(ids, 0) AS claims, coalesce(events, 0)::BIGINT AS counted, coalesce(held, 0) AS rollup_rows,
       counted - claims AS drift, drift = 0 AS is_exact
FROM (SELECT shard_id, count(*) AS ids FROM processed_events GROUP BY ALL)
FULL JOIN (SELECT shard_id, sum(event_count) AS events, count(*) AS held FROM stored_rollups GROUP BY ALL)
USING (shard_id)
