-- Unbroken runs of hot readings: hot rows with as many lower rows before them belong to one run.
WITH c AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm)),
r AS (SELECT *, count(*) FILTER (WHERE cpm < 1000) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS lows FROM c)
SELECT sensor_id, arg_min(seq, (ts, seq)) AS first_seq, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n,
  max(cpm) AS peak_cpm, arg_min(seq, (-cpm, ts, seq)) AS peak_seq, arg_min(lon, (-cpm, ts, seq)) AS lon,
  arg_min(lat, (-cpm, ts, seq)) AS lat, ((least(max(cpm), 50000e0) - 1000e0) / 49000e0) ^ 0.6e0 AS severity
FROM r WHERE cpm >= 1000 GROUP BY sensor_id, lows
