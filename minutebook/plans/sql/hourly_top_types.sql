WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY "hour" ORDER BY events DESC, event_type))::INT AS place,
           events / sum(events) OVER (PARTITION BY "hour") AS part
    FROM (
        SELECT date_trunc('hour', occurred_at) AS "hour", event_type, count(*) AS events
        FROM {{first_deliveries}}
        GROUP BY ALL
    )
)
SELECT ranked."hour", ranked.event_type, ranked.place AS "rank", ranked.events AS event_count, ranked.part AS "share",
       earlier.place AS previous_rank, coalesce(earlier.events, 0) AS previous_count
FROM ranked
LEFT JOIN ranked AS earlier
       ON earlier.event_type = ranked.event_type AND earlier."hour" = ranked."hour" - INTERVAL 1 HOUR
WHERE ranked.place <= 8
