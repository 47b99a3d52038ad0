SELECT consumer_group, topic, partition_id, end_offset, committed_offset,
       if(committed_offset IS NULL OR committed_offset < 0, end_offset, greatest(end_offset - committed_offset, 0))
           AS "lag"
FROM (SELECT DISTINCT consumer_group, topic FROM offset_commits)
JOIN {{partition_ends}} USING (topic)
LEFT JOIN {{group_positions}} USING (consumer_group, topic, partition_id)
