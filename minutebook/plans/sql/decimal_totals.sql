SELECT occurred_at::DATE AS "day", event_type, count(*) AS event_count, count(*) - count(amount) AS skipped,
       coalesce(sum(amount), 0)::DECIMAL(38, 6) AS total
FROM (
    SELECT *, if(abs("value") < 1e15, round("value"::VARCHAR::DECIMAL(38, 23), 6), NULL) AS amount
    FROM {{first_deliveries}}
)
GROUP BY ALL
