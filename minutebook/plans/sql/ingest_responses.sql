SELECT request_id,
       if(is_accepted, 202, 400) AS status,
       if(is_accepted, elements, 0)::INT AS accepted,
       CASE WHEN kind IS NULL THEN 'invalid_json' WHEN NOT is_accepted THEN 'invalid_event' END AS "error"
FROM {{judged_requests}}
