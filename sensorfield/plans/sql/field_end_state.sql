-- Dense excess field over the last four hours up to 2020-04-10 23:59:59, clipped to its 0.99 quantile (at least 6).
WITH mc AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm)),
sc AS (SELECT seq, ts, sensor_id, cpm FROM static_readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL AND isfinite(cpm)),
sites AS (SELECT sensor_id, lon, lat FROM sensor_sites WHERE sensor_id IS NOT NULL AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0),
mb AS (SELECT sensor_id, avg(cpm) AS own FROM mc WHERE ts < TIMESTAMP '2020-04-06 06:00:00' GROUP BY sensor_id),
mp AS (SELECT coalesce(avg(cpm) FILTER (WHERE ts < TIMESTAMP '2020-04-06 06:00:00'), avg(cpm)) AS pooled FROM mc),
sb AS (SELECT sensor_id, avg(cpm) AS own FROM sc WHERE ts < TIMESTAMP '2020-04-08 00:00:00' GROUP BY sensor_id),
sp AS (SELECT coalesce(avg(cpm) FILTER (WHERE ts < TIMESTAMP '2020-04-08 00:00:00'), avg(cpm)) AS pooled FROM sc),
mt AS (SELECT * FROM (SELECT *,
    row_number() OVER (PARTITION BY sensor_id, epoch_us(ts) // 600000000 ORDER BY cpm, ts, seq) AS lo,
    row_number() OVER (PARTITION BY sensor_id, epoch_us(ts) // 600000000 ORDER BY cpm DESC, ts, seq) AS hi
    FROM mc) WHERE lo = 1 OR hi = 1),
st AS (SELECT * FROM (SELECT *,
    row_number() OVER (PARTITION BY sensor_id, epoch_us(ts) // 600000000 ORDER BY cpm, ts, seq) AS lo,
    row_number() OVER (PARTITION BY sensor_id, epoch_us(ts) // 600000000 ORDER BY cpm DESC, ts, seq) AS hi
    FROM sc) WHERE lo = 1 OR hi = 1),
mrows AS (SELECT 'mobile' AS source, mt.seq, mt.ts, mt.sensor_id, mt.lon, mt.lat, mt.cpm,
    CASE WHEN mb.own IS NULL OR mb.own = 0 THEN mp.pooled ELSE mb.own END AS baseline, 1.0e0 AS obs_weight, 4.5e0 AS deadband
  FROM mt LEFT JOIN mb USING (sensor_id) CROSS JOIN mp),
srows AS (SELECT 'static' AS source, st.seq, st.ts, st.sensor_id, sites.lon, sites.lat, st.cpm,
    CASE WHEN sb.own IS NULL OR sb.own = 0 THEN sp.pooled ELSE sb.own END AS baseline, 1.6e0 AS obs_weight, 2.5e0 AS deadband
  FROM st JOIN sites USING (sensor_id) LEFT JOIN sb USING (sensor_id) CROSS JOIN sp),
pts AS (
  SELECT source, 'raw' AS mode, seq, ts, sensor_id, lon, lat, cpm, baseline, obs_weight, greatest(cpm, 0e0) AS value FROM mrows
  UNION ALL SELECT source, 'excess', seq, ts, sensor_id, lon, lat, cpm, baseline, obs_weight, greatest(cpm - baseline - deadband, 0e0) FROM mrows
  UNION ALL SELECT source, 'raw', seq, ts, sensor_id, lon, lat, cpm, baseline, obs_weight, greatest(cpm, 0e0) FROM srows
  UNION ALL SELECT source, 'excess', seq, ts, sensor_id, lon, lat, cpm, baseline, obs_weight, greatest(cpm - baseline - deadband, 0e0) FROM srows),
nodes AS (SELECT ix, iy, -120.0094e0 + ix * 0.3146e0 / 139 AS glon, -0.00853e0 + iy * 0.24152e0 / 109 AS glat
  FROM range(140) a(ix) CROSS JOIN range(110) b(iy)),
p AS (SELECT * FROM pts WHERE mode = 'excess' AND value > 0
      AND ts > TIMESTAMP '2020-04-10 19:59:59' AND ts <= TIMESTAMP '2020-04-10 23:59:59'),
pairs AS (SELECT n.ix, n.iy, n.glon, n.glat, p.obs_weight, p.value, (n.glon - p.lon) ^ 2 + (n.glat - p.lat) ^ 2 AS d2
          FROM nodes n CROSS JOIN p),
g AS (SELECT ix, iy, glon, glat, SUM(obs_weight * exp(-d2 / 0.000128e0)) AS support,
    SUM(obs_weight * exp(-d2 / 0.000128e0) * value) AS wsum, min(d2) AS min_d2 FROM pairs GROUP BY ix, iy, glon, glat),
z AS (SELECT ix::INT AS ix, iy::INT AS iy, glon AS lon, glat AS lat, wsum / greatest(support, 1e-12) AS z
      FROM g WHERE support >= 0.35e0 AND sqrt(min_d2) <= 0.018e0),
s AS (SELECT greatest(coalesce(quantile_cont(z, 0.99) FILTER (WHERE z > 0 AND isfinite(z)), 6e0), 6e0) AS zmax FROM z)
SELECT ix, iy, lon, lat, z, zmax, least(z, zmax) AS z_clipped FROM z CROSS JOIN s
