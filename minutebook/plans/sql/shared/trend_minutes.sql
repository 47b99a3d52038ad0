-- The last half hour per minute, and which of its minutes are current and completed.
SELECT bucket, sum(event_count)::BIGINT AS event_count,
       bucket = max(bucket) OVER () AS is_current,
       bucket < max(bucket) OVER () OR count(*) OVER () = 1 AS is_completed
FROM stored_rollups
WHERE bucket::TIMESTAMPTZ >= TIMESTAMPTZ '2026-03-02 15:20:30+00' - INTERVAL 30 MINUTE
GROUP BY bucket
