WITH RECURSIVE emitted AS (
    SELECT first(seq ORDER BY arrived_at, seq) AS seq, event_id, min(arrived_at) AS arrived_at, 1 AS claim_no
    FROM event_deliveries
    GROUP BY event_id
    UNION ALL
    SELECT first(later.seq ORDER BY later.arrived_at, later.seq), event_id, min(later.arrived_at), claim_no + 1
    FROM emitted JOIN event_deliveries AS later USING (event_id)
    WHERE later.arrived_at > emitted.arrived_at + INTERVAL 60 MINUTE
    GROUP BY event_id, claim_no
)
SELECT * FROM emitted
