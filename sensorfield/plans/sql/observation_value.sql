-- Each clean mobile reading in raw and excess mode, with the baseline falling back to the pooled level.
WITH mc AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm)),
mb AS (SELECT sensor_id, avg(cpm) AS own FROM mc WHERE ts < TIMESTAMP '2020-04-06 06:00:00' GROUP BY sensor_id),
mp AS (SELECT coalesce(avg(cpm) FILTER (WHERE ts < TIMESTAMP '2020-04-06 06:00:00'), avg(cpm)) AS pooled FROM mc),
r AS (SELECT mc.seq, mc.sensor_id, mc.cpm, CASE WHEN mb.own IS NULL OR mb.own = 0 THEN mp.pooled ELSE mb.own END AS baseline
  FROM mc LEFT JOIN mb USING (sensor_id) CROSS JOIN mp)
SELECT seq, sensor_id, 'raw' AS mode, baseline, 1.0e0 AS obs_weight, greatest(cpm, 0e0) AS value FROM r
UNION ALL SELECT seq, sensor_id, 'excess', baseline, 1.0e0, greatest(cpm - baseline - 4.5e0, 0e0) FROM r
