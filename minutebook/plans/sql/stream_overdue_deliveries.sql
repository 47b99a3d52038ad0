SELECT seq, sent.batch_id, arrived_at, count(attempt_id) AS failed_attempts
FROM event_deliveries AS sent
LEFT JOIN batch_attempts AS tried
       ON sent.batch_id = tried.batch_id AND started_at BETWEEN arrived_at AND arrived_at + INTERVAL 60 SECOND
GROUP BY ALL
HAVING count(*) FILTER (outcome = 'ok') = 0
