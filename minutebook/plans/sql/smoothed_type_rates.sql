-- After 1000 minutes a count has faded below the precision of a double.
WITH counts AS (
    SELECT event_type, "minute", epoch("minute") / 60 AS number, count(*) AS event_count
    FROM {{first_deliveries}}
    GROUP BY ALL
)
SELECT event_type, counts."minute", counts.event_count,
       sum(0.1 * earlier.event_count * pow(0.9, counts.number - earlier.number)) AS rate
FROM counts JOIN counts AS earlier USING (event_type)
WHERE earlier.number BETWEEN counts.number - 1000 AND counts.number
GROUP BY ALL
