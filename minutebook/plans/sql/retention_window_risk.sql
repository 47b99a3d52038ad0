WITH counted AS {{first_deliveries}}, repeats AS (
    SELECT event_id, epoch_us(sent.arrived_at) - epoch_us(counted.arrived_at) AS wait
    FROM event_deliveries AS sent JOIN counted USING (event_id)
    WHERE sent.seq > counted.seq
), minutes AS (
    SELECT epoch(date_trunc('minute', arrived_at))::BIGINT // 60 AS number, count(*) AS claims FROM counted GROUP BY ALL
), windows AS (
    SELECT unnest([1, 10, 60, 360, 1440, 10080]) AS window_minutes
), held AS (
    SELECT width, sum(claims) OVER (PARTITION BY width ORDER BY number RANGE width - 1 PRECEDING) AS claims
    FROM (SELECT *, unnest((SELECT list(window_minutes) FROM windows)) AS width FROM minutes)
)
SELECT window_minutes, count(event_id) AS repeats_beyond, count(DISTINCT event_id) AS ids_beyond,
       (SELECT coalesce(max(claims), 0)::BIGINT FROM held WHERE width = window_minutes) AS peak_claims
FROM windows LEFT JOIN repeats ON wait > window_minutes * 60000000::BIGINT
GROUP BY window_minutes
