-- Dense kernel field of raw mobile readings of 2020-04-08 10:00 to 12:00: every point meets every node.
WITH c AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm)),
nodes AS (SELECT ix, iy, -120.0094e0 + ix * 0.3146e0 / 139 AS glon, -0.00853e0 + iy * 0.24152e0 / 109 AS glat
  FROM range(140) a(ix) CROSS JOIN range(110) b(iy)),
p AS (SELECT lon, lat, 1.0e0 AS obs_weight, greatest(cpm, 0e0) AS value FROM c
      WHERE ts > TIMESTAMP '2020-04-08 10:00:00' AND ts <= TIMESTAMP '2020-04-08 12:00:00'),
pairs AS (SELECT n.ix, n.iy, n.glon, n.glat, p.obs_weight, p.value, (n.glon - p.lon) ^ 2 + (n.glat - p.lat) ^ 2 AS d2
          FROM nodes n CROSS JOIN p),
g AS (SELECT ix, iy, glon, glat, SUM(obs_weight * exp(-d2 / 0.000128e0)) AS support,
    SUM(obs_weight * exp(-d2 / 0.000128e0) * value) AS wsum, min(d2) AS min_d2 FROM pairs GROUP BY ix, iy, glon, glat)
SELECT ix::INT AS ix, iy::INT AS iy, glon AS lon, glat AS lat, wsum / greatest(support, 1e-12) AS z, support, sqrt(min_d2) AS min_dist
FROM g WHERE support >= 0.35e0 AND sqrt(min_d2) <= 0.018e0
