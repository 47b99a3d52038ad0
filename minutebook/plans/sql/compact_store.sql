SELECT bucket[:10]::DATE AS "day", count(*) AS rollup_rows, sum(event_count)::BIGINT AS event_count, sum(total) AS total
FROM {{apply_batches_to_store}}
GROUP BY ALL
