-- Median over meetings of a unit's mean reading less the average of the others' means.
WITH c AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm)),
m AS (SELECT floor((lon + 120.0094e0) * 139 / 0.3146e0 + 0.5e0) AS ix, floor((lat + 0.00853e0) * 109 / 0.24152e0 + 0.5e0) AS iy,
        epoch_us(ts) // 3600000000 AS hour, sensor_id, avg(cpm) AS mean, count(*) AS n FROM c GROUP BY ALL),
d AS (SELECT a.ix, a.iy, a.hour, a.sensor_id, a.n, a.mean - avg(b.mean) AS diff
      FROM m a JOIN m b ON a.ix = b.ix AND a.iy = b.iy AND a.hour = b.hour AND a.sensor_id <> b.sensor_id GROUP BY a.ix, a.iy, a.hour, a.sensor_id, a.n, a.mean)
SELECT sensor_id, count(*) AS meetings, sum(n)::BIGINT AS readings, median(diff) AS excess FROM d GROUP BY sensor_id
