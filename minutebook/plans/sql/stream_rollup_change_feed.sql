SELECT bucket, event_type, count(*) AS event_count, coalesce(sum("value"), 0) AS total, max(seq) AS "version"
FROM {{first_deliveries}}
GROUP BY ALL
