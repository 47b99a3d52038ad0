SELECT coalesce(sum(expected_count), 0)::BIGINT AS unique_events, coalesce(sum(stored_count), 0)::BIGINT AS counted,
       counted - unique_events AS drift, count(*) FILTER (stored_count <> expected_count) AS wrong_buckets,
       coalesce(sum(expected_total), 0) AS expected_value, coalesce(sum(stored_total), 0) AS counted_value,
       wrong_buckets = 0 AND abs(counted_value - expected_value) <= 1e-6 * greatest(abs(expected_value), 1) AS passed
FROM {{reconcile_rollups}}
