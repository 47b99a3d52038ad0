WITH counted AS {{first_deliveries}}, series AS (
    SELECT bucket, count(*) AS size, bucket < max(bucket) OVER () OR count(*) OVER () = 1 AS is_completed
    FROM counted
    WHERE "minute" >= (SELECT max(arrived_at) FROM event_deliveries) - INTERVAL 30 MINUTE
    GROUP BY bucket
)
SELECT count(*) AS events, coalesce(sum("value"), 0) AS "value", count(DISTINCT (bucket, event_type)) AS buckets,
       (SELECT event_type FROM counted GROUP BY ALL ORDER BY count(*) DESC, event_type LIMIT 1) AS top_type,
       (SELECT max(bucket) FROM series) AS current_bucket,
       (SELECT coalesce(arg_max(size, bucket), 0) FROM series) AS current_count,
       (SELECT coalesce(sum(size), 0)::BIGINT FROM series WHERE is_completed) AS completed_events,
       (SELECT coalesce(max(size), 0) FROM series WHERE is_completed) AS peak_count
FROM counted
