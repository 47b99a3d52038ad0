-- Each partition's end at its latest successful poll.
SELECT topic, partition_id, end_offset
FROM offset_probes
WHERE end_offset IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY probed_at DESC, end_offset DESC) = 1
