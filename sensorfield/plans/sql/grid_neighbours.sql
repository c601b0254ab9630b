-- Readings of 2020-04-08 10:00 to 12:00 paired with every node within 0.064 degrees.
WITH c AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm)),
nodes AS (SELECT ix, iy, -120.0094e0 + ix * 0.3146e0 / 139 AS glon, -0.00853e0 + iy * 0.24152e0 / 109 AS glat
  FROM range(140) a(ix) CROSS JOIN range(110) b(iy))
SELECT c.seq, n.ix::INT AS ix, n.iy::INT AS iy, (n.glon - c.lon) ^ 2 + (n.glat - c.lat) ^ 2 AS d2
FROM c CROSS JOIN nodes n
WHERE c.ts > TIMESTAMP '2020-04-08 10:00:00' AND c.ts <= TIMESTAMP '2020-04-08 12:00:00'
  AND (n.glon - c.lon) ^ 2 + (n.glat - c.lat) ^ 2 <= 0.064e0 * 0.064e0
