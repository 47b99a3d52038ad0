WITH expected AS (
    SELECT bucket, event_type, count(*) AS events, sum("value") AS amount
    FROM {{first_deliveries}} SEMI JOIN processed_events USING (event_id)
    GROUP BY ALL
)
SELECT bucket, event_type, coalesce(events, 0) AS expected_count, coalesce(event_count, 0) AS stored_count,
       stored_count - expected_count AS drift,
       coalesce(amount, 0) AS expected_total, coalesce(total, 0) AS stored_total,
       CASE WHEN event_count IS NULL THEN 'missing'
            WHEN events IS NULL THEN 'unexpected'
            WHEN drift <> 0 THEN 'count_drift'
            WHEN abs(stored_total - expected_total) >= 1e-6 THEN 'value_drift'
            ELSE 'exact' END AS status
FROM expected FULL JOIN {{merged_rollups}} USING (bucket, event_type)
WHERE bucket::TIMESTAMPTZ >= (SELECT min(arrived_at) FROM event_deliveries)
