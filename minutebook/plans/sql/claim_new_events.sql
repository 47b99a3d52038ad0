SELECT event_id, seq, bucket, event_type, "value"
FROM {{first_deliveries}} ANTI JOIN processed_events USING (event_id)
