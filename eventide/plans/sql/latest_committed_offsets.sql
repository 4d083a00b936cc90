-- Latest commit per (group_id, topic, partition): latest committed_at, then largest offset.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY group_id, topic, partition ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets
), counted AS (
    SELECT group_id, topic, partition, count(DISTINCT (committed_offset, committed_at)) AS commits
    FROM consumer_offsets GROUP BY group_id, topic, partition
)
SELECT r.group_id, r.topic, r.partition, r.committed_offset, r.committed_at, c.commits
FROM ranked r JOIN counted c USING (group_id, topic, partition)
WHERE r.rn = 1
