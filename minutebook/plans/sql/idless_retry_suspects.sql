SELECT request_id,
       lag(request_id) OVER same_body AS previous_request_id,
       epoch_us(received_at) - lag(epoch_us(received_at)) OVER same_body AS gap_us,
       idless_events
FROM ingest_requests
JOIN (
    SELECT request_id, count(*) AS idless_events FROM {{accepted_events}} WHERE sent_id IS NULL GROUP BY ALL
) USING (request_id)
WINDOW same_body AS (PARTITION BY producer, body ORDER BY received_at, request_id)
QUALIFY gap_us <= 300000000
