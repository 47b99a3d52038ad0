SELECT event_type, count(*) AS event_count, coalesce(sum("value"), 0) AS total, count(DISTINCT bucket) AS buckets
FROM {{first_deliveries}}
GROUP BY ALL
