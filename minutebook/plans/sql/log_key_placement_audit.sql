SELECT topic, event_id, count(*) AS messages, count(DISTINCT partition_id) AS "partitions",
       count(*) FILTER (msg_key IS DISTINCT FROM event_id) AS wrong_keys
FROM {{decoded_messages}}
WHERE is_usable
GROUP BY ALL
HAVING "partitions" > 1 OR wrong_keys > 0
