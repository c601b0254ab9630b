-- Each clean mobile reading with every hourly frame t (120 from 2020-04-06) where t - 2 h < ts <= t.
WITH c AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm)),
f AS (SELECT TIMESTAMP '2020-04-06 00:00:00' + to_hours(k) AS frame_ts FROM range(120) r(k))
SELECT c.seq, f.frame_ts FROM c JOIN f ON c.ts > f.frame_ts - INTERVAL 2 HOUR AND c.ts <= f.frame_ts
