WITH decoded AS {{decoded_messages}}, marked AS (
    SELECT *, bool_or(is_usable) OVER (PARTITION BY event_id) AS is_counted FROM decoded
)
SELECT reason, count(*) AS messages, count(*) - count(event_id) AS without_id,
       count(DISTINCT event_id) FILTER (is_counted) AS ids_counted_anyway,
       count(DISTINCT event_id) FILTER (NOT is_counted) AS ids_lost
FROM marked
WHERE reason IS NOT NULL
GROUP BY reason
