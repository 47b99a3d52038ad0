-- Requests with their numbers of elements and of invalid ones, and whether they are accepted.
SELECT requests.*, coalesce(elements, 0) AS elements, coalesce(invalid, 0) AS invalid,
       coalesce(elements <= 1000 AND invalid = 0, false) AS is_accepted
FROM {{parsed_requests}} AS requests
LEFT JOIN (
    SELECT request_id, count(*) AS elements, count(*) FILTER (len(bad_fields) > 0) AS invalid
    FROM {{submitted_events}}
    GROUP BY ALL
) USING (request_id)
