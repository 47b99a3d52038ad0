WITH owned AS (
    SELECT coalesce(tenant_id, 'demo') AS tenant, occurred_at::DATE AS "day", * FROM {{first_deliveries}}
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY tenant, "minute") AS in_minute,
           count(*) OVER (PARTITION BY tenant, "day", event_type) AS of_type
    FROM owned
)
SELECT tenant AS tenant_id, "day", count(*) AS event_count, coalesce(sum("value"), 0) AS total,
       count(DISTINCT event_type) AS event_types, count(DISTINCT "minute") AS active_minutes,
       max(in_minute) AS peak_minute_count, first(event_type ORDER BY of_type DESC, event_type) AS top_type
FROM sized
GROUP BY tenant, "day"
