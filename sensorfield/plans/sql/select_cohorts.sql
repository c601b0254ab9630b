-- Clean mobile readings once per watch group holding their sensor.
WITH c AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm))
SELECT g.group_name, g.position AS member, c.seq, c.sensor_id, c.ts, c.cpm
FROM c JOIN sensor_groups g USING (sensor_id)
