SELECT shard_id, count(*) FILTER (NOT is_old) AS kept, count(*) FILTER (is_old) AS expired,
       count(*) FILTER (claimed_at IS NULL) AS undated, min(claimed_at) FILTER (NOT is_old) AS oldest_kept,
       count(*) FILTER (is_old AND event_id IN (SELECT event_id FROM event_deliveries)) AS exposed
FROM (SELECT *, coalesce(claimed_at < TIMESTAMPTZ '2026-03-01 15:20:30+00', false) AS is_old FROM processed_events)
GROUP BY ALL
