SELECT *
FROM {{merged_rollups}}
WHERE bucket::TIMESTAMPTZ >= TIMESTAMPTZ '2026-03-02 15:20:30+00' - INTERVAL 60 MINUTE
ORDER BY bucket, event_type
