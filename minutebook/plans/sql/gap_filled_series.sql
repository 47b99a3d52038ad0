WITH counted AS {{first_deliveries}}, grid AS (
    SELECT event_type, unnest((
        SELECT generate_series(date_trunc('minute', min(arrived_at)), max(arrived_at), INTERVAL 1 MINUTE)
        FROM event_deliveries
    )) AS "minute"
    FROM (SELECT event_type FROM counted GROUP BY ALL ORDER BY count(*) DESC, event_type LIMIT 8)
)
SELECT event_type, "minute", count(seq) AS event_count,
       avg(count(seq)) OVER (PARTITION BY event_type ORDER BY "minute" ROWS 14 PRECEDING) AS avg_15m
FROM grid LEFT JOIN counted USING (event_type, "minute")
GROUP BY event_type, "minute"
