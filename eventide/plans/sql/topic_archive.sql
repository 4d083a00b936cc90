SELECT DISTINCT topic, "partition", "offset", "key", "value", "timestamp", "timestampType",
       strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d--%H') AS hour
FROM (SELECT * FROM sensor_records UNION ALL SELECT * FROM gateway_records UNION ALL SELECT * FROM text_records)
