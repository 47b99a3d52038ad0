WITH valid_rows AS (
    SELECT event_id, ts, event_type, coalesce("value", 1) AS amount
    FROM events
    WHERE ts IS NOT NULL AND isfinite(amount)
      AND length(regexp_replace(event_type, '[\x{10000}-\x{10FFFF}]', '..', 'g')) BETWEEN 1 AND 64
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ts, event_type, amount) = 1
)
SELECT strftime(ts, '%Y-%m-%dT%H:%M:00.000Z') AS bucket, event_type, count(*) AS event_count, sum(amount) AS total
FROM valid_rows
GROUP BY ALL
