SELECT batch_id, count(*) AS received, count(*) FILTER (is_new) AS inserted, received - inserted AS duplicates,
       received - count(DISTINCT event_id) AS in_batch_repeats, duplicates - in_batch_repeats AS known_ids
FROM (
    SELECT *, seq = min(seq) OVER (PARTITION BY event_id)
              AND event_id NOT IN (SELECT event_id FROM processed_events) AS is_new
    FROM event_deliveries
)
GROUP BY batch_id
