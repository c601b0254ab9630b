-- One-minute min/max thinned, log-safe rows of the static roster.
WITH c AS (SELECT seq, ts, sensor_id, cpm FROM static_readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL AND isfinite(cpm)),
r AS (SELECT *,
  row_number() OVER (PARTITION BY sensor_id, epoch_us(ts) // 60000000 ORDER BY cpm, ts, seq) AS lo,
  row_number() OVER (PARTITION BY sensor_id, epoch_us(ts) // 60000000 ORDER BY cpm DESC, ts, seq) AS hi
  FROM c WHERE sensor_id IN (1, 4, 6, 9, 11, 12, 13, 14, 15))
SELECT seq, sensor_id, ts, cpm, CASE WHEN cpm <= 0 THEN 0.1e0 ELSE cpm END AS cpm_log FROM r WHERE lo = 1 OR hi = 1
