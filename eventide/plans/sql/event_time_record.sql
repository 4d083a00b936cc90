-- Every gateway record's own timestamp as its event time, also as epoch milliseconds.
SELECT partition, "offset", "timestamp" AS event_time, epoch_ms("timestamp") AS event_ms
FROM gateway_records
