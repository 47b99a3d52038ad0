SELECT event_type, "minute", count(*) AS event_count,
       (sum(count(*)) OVER of_type)::BIGINT AS running_count,
       sum(coalesce(sum("value"), 0)) OVER of_type AS running_total,
       (sum(count(*)) OVER (ORDER BY "minute"))::BIGINT AS running_all
FROM {{first_deliveries}}
GROUP BY event_type, "minute"
WINDOW of_type AS (PARTITION BY event_type ORDER BY "minute")
