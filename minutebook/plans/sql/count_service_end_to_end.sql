SELECT coalesce(sent_time[:16], strftime(received_at, '%Y-%m-%dT%H:%M')) || ':00.000Z' AS bucket, event_type,
       count(*) AS event_count, sum(coalesce(sent_value, 1)) AS total
FROM (
    SELECT * FROM {{accepted_events}}
    QUALIFY sent_id IS NULL
         OR row_number() OVER (PARTITION BY sent_id ORDER BY received_at, request_id, event_index) = 1
)
GROUP BY ALL
