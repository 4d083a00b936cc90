-- Sensor records at or after the sensor-summary group's committed offset of their partition.
WITH latest AS (
    SELECT partition, committed_offset FROM (
        SELECT *, row_number() OVER (PARTITION BY partition ORDER BY committed_at DESC, committed_offset DESC) AS rn
        FROM consumer_offsets WHERE group_id = 'sensor-summary' AND topic = 'sensor-readings') WHERE rn = 1
)
SELECT r.key, r.value, r.topic, r.partition, r."offset", r."timestamp", r."timestampType"
FROM sensor_records r JOIN latest l USING (partition)
WHERE r.topic = 'sensor-readings' AND r."offset" >= l.committed_offset
