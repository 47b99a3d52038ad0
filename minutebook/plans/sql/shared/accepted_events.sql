-- The events of accepted requests.
SELECT *
FROM {{submitted_events}}
QUALIFY count(*) OVER (PARTITION BY request_id) <= 1000 AND max(len(bad_fields)) OVER (PARTITION BY request_id) = 0
