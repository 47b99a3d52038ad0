WITH signs AS (
    SELECT coalesce(tenant_id, 'demo') AS tenant, arrived_at,
           arrived_at > lag(arrived_at) OVER (PARTITION BY tenant ORDER BY arrived_at) + INTERVAL 15 MINUTE AS resumes
    FROM event_deliveries
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY tenant ORDER BY arrived_at) AS spell FROM signs
)
SELECT tenant AS tenant_id, min(arrived_at) AS first_at, max(arrived_at) AS last_at, count(*) AS deliveries,
       (SELECT max(arrived_at) FROM event_deliveries) > last_at + INTERVAL 15 MINUTE AS fell_silent
FROM numbered
GROUP BY tenant, spell
