WITH steps AS (
    SELECT *, row_number() OVER reader AS place, lag(committed_offset) OVER reader AS previous_offset
    FROM offset_commits
    WHERE committed_offset >= 0
    WINDOW reader AS (PARTITION BY consumer_group, topic, partition_id ORDER BY committed_at, commit_id)
)
SELECT commit_id, consumer_group, topic, partition_id, committed_at, previous_offset,
       previous_offset - committed_offset AS replayed,
       (SELECT min(later.committed_at)
        FROM steps AS later
        WHERE later.consumer_group = steps.consumer_group AND later.topic = steps.topic
          AND later.partition_id = steps.partition_id AND later.place > steps.place
          AND later.committed_offset >= steps.previous_offset) AS recovered_at
FROM steps
WHERE committed_offset < previous_offset
