WITH series AS {{trend_minutes}}
SELECT events, "value", buckets, top[1].event_type AS top_type,
       (SELECT bucket FROM series WHERE is_current) AS current_bucket,
       (SELECT coalesce(max(event_count), 0) FROM series WHERE is_current) AS current_count,
       (SELECT coalesce(sum(event_count), 0)::BIGINT FROM series WHERE is_completed) AS completed_events,
       (SELECT coalesce(max(event_count), 0) FROM series WHERE is_completed) AS peak_count,
       "lag",
       CASE WHEN "lag" = 0 THEN 'caught up' WHEN "lag" < 5000 THEN 'catching up' ELSE 'falling behind' END AS lag_state
FROM {{dashboard_snapshot}}
