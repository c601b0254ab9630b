-- Thirty-second thinned, log-safe rows of each watch group's members.
WITH c AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm)),
r AS (SELECT *,
  row_number() OVER (PARTITION BY sensor_id, epoch_us(ts) // 30000000 ORDER BY cpm, ts, seq) AS lo,
  row_number() OVER (PARTITION BY sensor_id, epoch_us(ts) // 30000000 ORDER BY cpm DESC, ts, seq) AS hi
  FROM c)
SELECT g.group_name, g.position AS member, r.seq, r.sensor_id, r.ts, r.cpm,
  CASE WHEN r.cpm <= 0 THEN 0.1e0 ELSE r.cpm END AS cpm_log
FROM r JOIN sensor_groups g USING (sensor_id) WHERE lo = 1 OR hi = 1
