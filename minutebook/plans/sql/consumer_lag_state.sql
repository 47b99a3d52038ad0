SELECT consumer_group, topic, count(end_offset) AS "partitions",
       sum(greatest(end_offset - greatest(committed_offset, 0), 0))::BIGINT AS "lag",
       CASE WHEN "lag" = 0 THEN 'caught up' WHEN "lag" < 5000 THEN 'catching up' ELSE 'falling behind' END AS state
FROM (SELECT DISTINCT consumer_group, topic FROM offset_commits)
LEFT JOIN {{partition_ends}} USING (topic)
LEFT JOIN {{group_positions}} USING (consumer_group, topic, partition_id)
GROUP BY consumer_group, topic
