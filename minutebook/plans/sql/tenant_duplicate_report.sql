WITH judged AS (
    SELECT coalesce(tenant_id, 'demo') AS tenant,
           seq = min(seq) OVER (PARTITION BY event_id) AS is_first,
           seq > min(seq) OVER (PARTITION BY event_id, coalesce(tenant_id, 'demo')) AS is_own_repeat
    FROM event_deliveries
)
SELECT tenant AS tenant_id, count(*) AS deliveries, count(*) FILTER (is_first) AS counted,
       count(*) FILTER (is_own_repeat) AS own_repeats,
       count(*) FILTER (NOT is_first AND NOT is_own_repeat) AS lost_to_others,
       (deliveries - counted) / deliveries AS duplicate_share
FROM judged
GROUP BY tenant
