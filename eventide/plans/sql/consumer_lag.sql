-- Records between each group's committed position and the end of every partition of its topic.
WITH latest AS (
    SELECT group_id, topic, partition, committed_offset FROM (
        SELECT *, row_number() OVER (
            PARTITION BY group_id, topic, partition ORDER BY committed_at DESC, committed_offset DESC) AS rn
        FROM consumer_offsets) WHERE rn = 1
), bounds AS (
    SELECT 'sensor-summary' AS group_id, topic, partition, min("offset") AS log_start, max("offset") + 1 AS end_offset
    FROM sensor_records GROUP BY topic, partition
    UNION ALL
    SELECT 'sensor-files', topic, partition, min("offset"), max("offset") + 1 FROM gateway_records GROUP BY topic, partition
    UNION ALL
    SELECT 'word-count', topic, partition, min("offset"), max("offset") + 1 FROM text_records GROUP BY topic, partition
)
SELECT b.group_id, b.topic, b.partition, b.log_start, b.end_offset, l.committed_offset,
       b.end_offset - coalesce(l.committed_offset, b.log_start) AS lag
FROM bounds b LEFT JOIN latest l USING (group_id, topic, partition)
