-- Daily totals of one-minute thinned mobile rows and the drift at each day's last row.
WITH c AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm)),
b AS (SELECT sensor_id, avg(cpm) AS own FROM c WHERE ts < TIMESTAMP '2020-04-06 06:00:00' GROUP BY sensor_id),
cb AS (SELECT c.*, CASE WHEN b.own IS NULL OR b.own = 0 OR NOT isfinite(b.own) THEN 25.86e0 ELSE b.own END AS baseline
       FROM c LEFT JOIN b USING (sensor_id)),
r AS (SELECT *,
  row_number() OVER (PARTITION BY sensor_id, epoch_us(ts) // 60000000 ORDER BY cpm, ts, seq) AS lo,
  row_number() OVER (PARTITION BY sensor_id, epoch_us(ts) // 60000000 ORDER BY cpm DESC, ts, seq) AS hi
  FROM cb),
s AS (SELECT seq, sensor_id, ts, cpm, baseline,
  sum(cpm - baseline) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cusum
  FROM r WHERE lo = 1 OR hi = 1)
SELECT sensor_id, CAST(ts AS DATE) AS day, count(*) AS n, sum(cpm) AS cpm_sum, first(baseline) AS baseline,
  max(ts) AS last_ts, arg_max(seq, (ts, seq)) AS last_seq, arg_max(cusum, (ts, seq)) AS cusum
FROM s GROUP BY 1, 2
