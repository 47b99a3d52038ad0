WITH firsts AS (
    SELECT *, date_trunc('minute', occurred_at) + INTERVAL 11 MINUTE AS closes_at
    FROM event_deliveries
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, seq) = 1
)
SELECT strftime(occurred_at, '%Y-%m-%dT%H:%M:00.000Z') AS bucket, event_type,
       count(*) AS event_count, coalesce(sum("value"), 0) AS total
FROM firsts
WHERE arrived_at < closes_at AND closes_at <= (SELECT max(arrived_at) FROM event_deliveries)
GROUP BY ALL
