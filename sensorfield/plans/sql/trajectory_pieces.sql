-- Position-change vertices per mobile sensor, one time-ordered list for every ten minutes.
WITH c AS (SELECT seq, ts, sensor_id, lon, lat FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm)),
l AS (SELECT *, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat, row_number() OVER w AS rn
      FROM c WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq))
SELECT sensor_id, time_bucket(INTERVAL 10 MINUTE, ts, TIMESTAMP '1970-01-01') AS piece_start, count(*) AS n_vertices,
  list({'ts': ts, 'seq': seq, 'lon': lon, 'lat': lat} ORDER BY ts, seq) AS path
FROM l WHERE rn = 1 OR lon <> plon OR lat <> plat GROUP BY 1, 2
