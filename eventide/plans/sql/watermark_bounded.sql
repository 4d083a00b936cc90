-- Largest record time among earlier offsets of the same partition, minus 5 seconds.
SELECT partition, "offset", "timestamp" AS event_time,
       max("timestamp") OVER (
           PARTITION BY partition ORDER BY "offset"
           RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
FROM gateway_records
