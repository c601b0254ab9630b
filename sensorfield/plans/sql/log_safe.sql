-- Clean static readings with non-positive values replaced by 0.1.
WITH c AS (SELECT seq, ts, sensor_id, cpm FROM static_readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL AND isfinite(cpm))
SELECT seq, sensor_id, ts, cpm, CASE WHEN cpm <= 0 THEN 0.1e0 ELSE cpm END AS cpm_log FROM c
