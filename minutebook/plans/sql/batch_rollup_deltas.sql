SELECT batch_id, bucket, event_type, count(*) AS event_count, coalesce(sum("value"), 0) AS total
FROM {{first_deliveries}}
GROUP BY ALL
