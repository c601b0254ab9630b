-- Each clean mobile reading with its sensor's early mean, or 25.86 when missing or zero.
WITH c AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm)),
b AS (SELECT sensor_id, avg(cpm) AS own FROM c WHERE ts < TIMESTAMP '2020-04-06 06:00:00' GROUP BY sensor_id),
cb AS (SELECT c.*, CASE WHEN b.own IS NULL OR b.own = 0 OR NOT isfinite(b.own) THEN 25.86e0 ELSE b.own END AS baseline
       FROM c LEFT JOIN b USING (sensor_id))
SELECT seq, sensor_id, ts, cpm, baseline FROM cb
