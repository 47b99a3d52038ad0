-- Each id's first delivery, with its minute of occurrence.
SELECT *,
       date_trunc('minute', occurred_at) AS "minute",
       strftime(occurred_at, '%Y-%m-%dT%H:%M:00.000Z') AS bucket
FROM event_deliveries
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
