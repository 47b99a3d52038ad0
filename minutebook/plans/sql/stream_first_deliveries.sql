SELECT event_id, seq, tenant_id, event_type, "value", occurred_at
FROM {{first_deliveries}} ANTI JOIN processed_events USING (event_id)
