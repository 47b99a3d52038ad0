SELECT count(*) AS observations,
       if(count(DISTINCT size) > 1, regr_intercept(duration_s, size), NULL) AS fixed_s,
       if(count(DISTINCT size) > 1, regr_slope(duration_s, size), NULL) AS per_event_s,
       if(count(DISTINCT size) > 1 AND count(DISTINCT duration_s) > 1, regr_r2(duration_s, size), NULL) AS r_squared
FROM batch_attempts JOIN (SELECT batch_id, count(*) AS size FROM event_deliveries GROUP BY ALL) USING (batch_id)
WHERE outcome = 'ok' AND duration_s IS NOT NULL
