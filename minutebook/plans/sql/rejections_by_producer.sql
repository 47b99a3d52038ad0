SELECT received_at::DATE AS "day", coalesce(producer, 'unknown') AS producer,
       count(*) AS requests,
       count(*) FILTER (NOT is_accepted) AS rejected,
       rejected / requests AS rejected_share,
       sum(invalid)::BIGINT AS invalid_events,
       sum(if(is_accepted, 0, elements - invalid))::BIGINT AS valid_events_lost
FROM {{judged_requests}}
GROUP BY 1, 2
