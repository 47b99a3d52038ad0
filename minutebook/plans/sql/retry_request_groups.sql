-- Every request starts with its own rank and keeps taking the lowest one among the requests it is linked to.
WITH RECURSIVE carried AS (
    SELECT DISTINCT request_id, received_at, sent_id FROM {{accepted_events}}
), ranked AS (
    SELECT DISTINCT request_id, dense_rank() OVER (ORDER BY received_at, request_id) AS place FROM carried
), labels(request_id, place) USING KEY (request_id) AS (
    SELECT * FROM ranked
    UNION ALL
    SELECT other.request_id, min(labels.place)
    FROM labels
    JOIN carried AS own USING (request_id)
    JOIN carried AS other USING (sent_id)
    JOIN recurring.labels AS known ON known.request_id = other.request_id AND labels.place < known.place
    GROUP BY ALL
)
SELECT labels.request_id, ranked.request_id AS group_id, count(*) OVER (PARTITION BY place) AS group_size
FROM labels JOIN ranked USING (place)
