SELECT topic, partition_id, log_offset, reason, payload
FROM {{decoded_messages}}
WHERE reason IS NOT NULL
