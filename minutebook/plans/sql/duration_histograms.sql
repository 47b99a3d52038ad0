WITH bounds AS (
    SELECT 'ingest' AS metric,
           unnest(['0.0005', '0.001', '0.0025', '0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '1', '+Inf']) AS le
    UNION ALL
    SELECT 'batch_apply', unnest(['0.001', '0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '1', '2.5', '+Inf'])
), timings AS (
    SELECT 'ingest' AS metric, duration_s FROM ingest_requests
    UNION ALL
    SELECT 'batch_apply', duration_s FROM batch_attempts
)
SELECT metric, le, count(*) FILTER (duration_s <= le::DOUBLE) AS cumulative_count,
       count(duration_s) AS observations, coalesce(sum(duration_s), 0) AS sum_s
FROM bounds LEFT JOIN timings USING (metric)
GROUP BY ALL
