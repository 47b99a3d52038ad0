SELECT request_id, event_index, len(bad_fields) = 0 AS "valid", bad_fields
FROM {{submitted_events}}
