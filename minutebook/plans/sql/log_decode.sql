SELECT topic, partition_id, log_offset, event_id, tenant_id, event_type, "value", occurred_at, bucket
FROM {{decoded_messages}}
WHERE is_usable
