SELECT (row_number() OVER (ORDER BY event_count DESC, event_type))::INT AS "rank", *,
       100 * event_count / greatest(max(event_count) OVER (), 1) AS percent_of_top
FROM (SELECT event_type, sum(event_count)::BIGINT AS event_count, sum(total) AS total FROM stored_rollups GROUP BY ALL)
QUALIFY "rank" <= 8
