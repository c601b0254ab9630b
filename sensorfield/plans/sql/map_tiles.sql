-- Readings of each tile and day, every zoom level summed up from the readings by itself.
WITH c AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm))
SELECT zoom::INT AS zoom, least(floor((lon + 120.0094e0) / 0.3146e0 * 2 ^ zoom), 2 ^ zoom - 1)::INT AS x,
  least(floor((lat + 0.00853e0) / 0.24152e0 * 2 ^ zoom), 2 ^ zoom - 1)::INT AS y, ts::DATE AS day, count(*) AS n,
  count(DISTINCT sensor_id) AS units, count(*) FILTER (WHERE cpm >= 1000) AS hot, avg(cpm) AS mean_cpm, max(cpm) AS peak_cpm,
  arg_min(seq, (-cpm, ts, seq)) AS peak_seq
FROM c CROSS JOIN range(11) z(zoom) GROUP BY 1, 2, 3, 4
