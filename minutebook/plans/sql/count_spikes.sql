WITH counted AS (
    SELECT event_type, seq, time_bucket(INTERVAL 10 MINUTE, occurred_at) AS slot_start FROM {{first_deliveries}}
), grid AS (
    SELECT event_type, unnest((
        SELECT range(time_bucket(INTERVAL 10 MINUTE, min(arrived_at)),
                     time_bucket(INTERVAL 10 MINUTE, max(arrived_at)), INTERVAL 10 MINUTE)
        FROM event_deliveries
    )) AS slot_start
    FROM (SELECT DISTINCT event_type FROM counted)
), series AS (
    SELECT event_type, slot_start, count(seq) AS event_count,
           list(count(seq)) OVER (
               PARTITION BY event_type ORDER BY slot_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING
           ) AS history
    FROM grid LEFT JOIN counted USING (event_type, slot_start)
    GROUP BY event_type, slot_start
), based AS (
    SELECT *, list_median(history) AS baseline FROM series WHERE len(history) = 12
)
SELECT event_type, slot_start, event_count, baseline,
       list_median([abs(earlier - baseline) FOR earlier IN history]) AS spread,
       if(event_count > baseline, 'spike', 'drop') AS direction
FROM based
WHERE abs(event_count - baseline) > 5 * greatest(spread, 1)
