SELECT event_id, seq, tenant_id, event_type, "value", occurred_at, count(*) OVER (PARTITION BY event_id) - 1 AS repeats
FROM event_deliveries
QUALIFY seq = min(seq) OVER (PARTITION BY event_id)
