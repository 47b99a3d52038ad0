SELECT bucket, event_type, count(*) FILTER (known) AS event_count,
       coalesce(sum("value") FILTER (known), 0) AS total, count(*) AS final_count
FROM (SELECT *, arrived_at <= TIMESTAMPTZ '2026-03-05 12:00:30+00' AS known FROM {{first_deliveries}})
GROUP BY ALL
HAVING bool_or(known)
