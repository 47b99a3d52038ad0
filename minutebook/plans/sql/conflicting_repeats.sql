SELECT event_id, min(sent.seq) AS first_seq, count(*) AS deliveries,
       count(DISTINCT (sent.tenant_id, sent.event_type, sent.value, sent.occurred_at)) AS variants,
       count(*) FILTER (
           (sent.tenant_id, sent.event_type, sent.value, sent.occurred_at)
           IS DISTINCT FROM (won.tenant_id, won.event_type, won.value, won.occurred_at)
       ) AS conflicting,
       list_filter([
           if(bool_or(sent.tenant_id IS DISTINCT FROM won.tenant_id), 'tenant_id', NULL),
           if(bool_or(sent.event_type <> won.event_type), 'event_type', NULL),
           if(bool_or(sent.value IS DISTINCT FROM won.value), 'value', NULL),
           if(bool_or(sent.occurred_at <> won.occurred_at), 'occurred_at', NULL)
       ], lambda name: name IS NOT NULL) AS changed_fields
FROM event_deliveries AS sent JOIN {{first_deliveries}} AS won USING (event_id)
GROUP BY event_id
HAVING variants > 1
