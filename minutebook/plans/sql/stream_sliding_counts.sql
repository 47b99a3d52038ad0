SELECT "minute" - to_minutes(age) AS window_start, event_type,
       count(*) AS event_count, coalesce(sum("value"), 0) AS total
FROM (SELECT *, unnest(range(5)) AS age FROM {{first_deliveries}})
GROUP BY ALL
