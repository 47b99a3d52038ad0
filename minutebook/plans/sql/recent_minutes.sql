SELECT (row_number() OVER (ORDER BY bucket DESC))::INT AS "rank", bucket, event_count
FROM {{trend_minutes}}
WHERE is_completed
QUALIFY "rank" <= 12
