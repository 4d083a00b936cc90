-- Sensor records present in more than one row, with their number of copies.
SELECT topic, partition, "offset", count(*) AS copies
FROM sensor_records
GROUP BY topic, partition, "offset"
HAVING count(*) > 1
