SELECT key_name, count(*) AS events, count(DISTINCT request_id) AS requests,
       count(*) FILTER (sent_id IS NULL) AS events_without_id,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT *, unnest(list_distinct(keys)) AS key_name FROM {{accepted_events}})
WHERE key_name NOT IN ('eventId', 'tenantId', 'type', 'value', 'occurredAt')
GROUP BY ALL
