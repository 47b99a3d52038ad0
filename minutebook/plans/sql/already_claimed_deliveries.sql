SELECT seq, batch_id, event_id, shard_id, claimed_at
FROM event_deliveries JOIN processed_events USING (event_id)
