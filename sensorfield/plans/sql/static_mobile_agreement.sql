-- Every site against every mobile reading, kept within 0.018 degrees, per hour with readings of both.
WITH c AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm)),
sc AS (SELECT seq, ts, sensor_id, cpm FROM static_readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL AND isfinite(cpm)),
s AS (SELECT DISTINCT sensor_id, lon, lat FROM sensor_sites WHERE lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0),
f AS (SELECT s.sensor_id, lon, lat, date_trunc('hour', ts) AS bin_start, count(*) AS n, avg(cpm) AS mean, coalesce(stddev_samp(cpm), 0) AS std
      FROM s JOIN sc USING (sensor_id) GROUP BY ALL),
m AS (SELECT s.sensor_id, s.lon, s.lat, date_trunc('hour', c.ts) AS bin_start, count(*) AS n, count(DISTINCT c.sensor_id) AS units, avg(cpm) AS mean,
        coalesce(stddev_samp(cpm), 0) AS std
      FROM s JOIN c ON (c.lon - s.lon) * (c.lon - s.lon) + (c.lat - s.lat) * (c.lat - s.lat) <= 0.000324e0 GROUP BY s.sensor_id, s.lon, s.lat, bin_start)
SELECT sensor_id, lon, lat, bin_start, f.n AS static_n, f.mean AS static_mean, f.mean - 1.96e0 * f.std / sqrt(f.n) AS static_ci0,
  f.mean + 1.96e0 * f.std / sqrt(f.n) AS static_ci1, m.n AS mobile_n, m.units AS mobile_units, m.mean AS mobile_mean,
  m.mean - 1.96e0 * m.std / sqrt(m.n) AS mobile_ci0, m.mean + 1.96e0 * m.std / sqrt(m.n) AS mobile_ci1,
  static_ci0 <= mobile_ci1 AND mobile_ci0 <= static_ci1 AS agree
FROM f JOIN m USING (sensor_id, lon, lat, bin_start)
