WITH counted AS {{first_deliveries}}, revisions AS (
    SELECT "minute", event_type, date_trunc('minute', arrived_at) AS revised_at,
           count(*) AS added_count, coalesce(sum("value"), 0) AS added_total
    FROM counted
    WHERE revised_at > "minute"
    GROUP BY ALL
)
SELECT "minute", event_type, revised_at,
       (row_number() OVER (PARTITION BY "minute", event_type ORDER BY revised_at))::INT AS revision,
       added_count, added_total, count(*) FILTER (arrived_at < revised_at) AS count_before,
       count_before + added_count AS count_after
FROM revisions JOIN counted USING ("minute", event_type)
GROUP BY "minute", event_type, revised_at, added_count, added_total
