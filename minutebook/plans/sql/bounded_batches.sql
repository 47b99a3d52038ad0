SELECT batch_no, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS received,
       count(*) FILTER (is_first) AS inserted, count(*) FILTER (NOT is_first) AS duplicates
FROM (
    SELECT seq, (row_number() OVER (ORDER BY seq) - 1) // 500 AS batch_no,
           seq = min(seq) OVER (PARTITION BY event_id) AS is_first
    FROM event_deliveries
)
GROUP BY ALL
