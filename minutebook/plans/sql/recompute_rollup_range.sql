SELECT *, false AS recomputed
FROM {{merged_rollups}}
WHERE bucket < '2026-03-02T06' OR bucket >= '2026-03-02T14'
UNION ALL
SELECT bucket, event_type, count(*), coalesce(sum("value"), 0), true
FROM {{first_deliveries}} SEMI JOIN processed_events USING (event_id)
WHERE bucket >= '2026-03-02T06' AND bucket < '2026-03-02T14'
GROUP BY bucket, event_type
