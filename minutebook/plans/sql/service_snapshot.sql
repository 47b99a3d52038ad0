WITH published AS (
    SELECT *, (SELECT max(received_at) FROM ingest_requests) AS now,
           coalesce(sent_time[:16], strftime(received_at, '%Y-%m-%dT%H:%M')) || ':00.000Z' AS bucket,
           sent_id IS NULL
           OR row_number() OVER (PARTITION BY sent_id ORDER BY received_at, request_id, event_index) = 1 AS is_first
    FROM {{accepted_events}}
), phased AS MATERIALIZED (
    SELECT *, 'behind' AS phase, received_at < now - INTERVAL 15 MINUTE AS is_handled FROM published
    UNION ALL
    SELECT *, 'drained', true FROM published
), rollups AS (
    SELECT phase, bucket, event_type, bucket::TIMESTAMPTZ >= now - INTERVAL 30 MINUTE AS is_recent,
           count(*) AS event_count, sum(coalesce(sent_value, 1)) AS total
    FROM phased
    WHERE is_handled AND is_first
    GROUP BY ALL
), leaders AS (
    SELECT phase, event_type, sum(event_count)::BIGINT AS events, sum(total) AS total
    FROM rollups
    GROUP BY phase, event_type
    QUALIFY row_number() OVER (PARTITION BY phase ORDER BY events DESC, event_type) <= 8
), lags AS (
    SELECT phase, count(*) FILTER (NOT is_handled) AS "lag"
    FROM (VALUES ('behind'), ('drained')) AS phases(phase) LEFT JOIN phased USING (phase)
    GROUP BY ALL
)
SELECT phase, coalesce(sum(event_count), 0)::BIGINT AS events, coalesce(sum(total), 0) AS "value",
       count(bucket) AS buckets, "lag",
       CASE WHEN "lag" = 0 THEN 'caught up' WHEN "lag" < 5000 THEN 'catching up' ELSE 'falling behind' END AS state,
       (SELECT coalesce(list(struct_pack(own.event_type, event_count := own.events, own.total)
                             ORDER BY own.events DESC, own.event_type), [])
        FROM leaders AS own WHERE own.phase = lags.phase) AS top,
       coalesce(list(struct_pack(bucket, event_type, event_count, total) ORDER BY bucket, event_type)
                FILTER (is_recent), []) AS recent
FROM lags LEFT JOIN rollups USING (phase)
GROUP BY phase, "lag"
