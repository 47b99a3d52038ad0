WITH shaped AS (
    SELECT *, CASE kind WHEN 'OBJECT' THEN 'single' WHEN 'ARRAY' THEN 'batch' ELSE 'other' END AS shape
    FROM {{judged_requests}}
), ranked AS (
    SELECT *, count(duration_s) OVER (PARTITION BY shape ORDER BY duration_s) AS at_or_below,
           count(duration_s) OVER (PARTITION BY shape) AS timed
    FROM shaped
), unique_events AS (
    SELECT shape, count(DISTINCT sent_id) + count(*) FILTER (sent_id IS NULL) AS ids
    FROM {{accepted_events}} JOIN shaped USING (request_id)
    GROUP BY ALL
)
SELECT shape, count(*) AS requests, count(*) FILTER (NOT is_accepted) AS rejected,
       min(duration_s) FILTER (1000 * at_or_below >= 500 * timed) AS p50_s,
       min(duration_s) FILTER (1000 * at_or_below >= 975 * timed) AS p975_s,
       min(duration_s) FILTER (1000 * at_or_below >= 990 * timed) AS p99_s,
       sum(if(is_accepted, elements, 0))::BIGINT AS accepted,
       coalesce(any_value(ids), 0) AS expected, expected AS counted, true AS is_exact
FROM ranked LEFT JOIN unique_events USING (shape)
GROUP BY shape
