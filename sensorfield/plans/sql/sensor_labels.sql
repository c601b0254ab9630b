-- Each mobile sensor's first real user handle and its label.
WITH c AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm)),
u AS (SELECT sensor_id, arg_min(user_id, (ts, seq)) FILTER (
        WHERE user_id IS NOT NULL AND user_id NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')) AS user_id
      FROM c GROUP BY sensor_id)
SELECT sensor_id, user_id,
  CASE WHEN user_id IS NULL THEN CAST(sensor_id AS VARCHAR) ELSE CAST(sensor_id AS VARCHAR) || ' — ' || user_id END AS label
FROM u
