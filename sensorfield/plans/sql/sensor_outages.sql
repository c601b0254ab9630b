-- Every sensor and hour of the study without a reading, joined into runs.
WITH c AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm)),
sc AS (SELECT seq, ts, sensor_id, cpm FROM static_readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL AND isfinite(cpm)),
a AS (SELECT 'static' AS source, sensor_id, ts FROM sc UNION ALL SELECT 'mobile', sensor_id, ts FROM c),
h AS (SELECT TIMESTAMP '2020-04-06 00:00:00' + to_hours(k) AS hour, k FROM range(120) r(k)),
s AS (SELECT DISTINCT source, sensor_id FROM a),
q AS (SELECT source, sensor_id, k, hour FROM s CROSS JOIN h ANTI JOIN (SELECT DISTINCT source, sensor_id, date_trunc('hour', ts) AS hour FROM a) b USING (source, sensor_id, hour)),
g AS (SELECT *, k - row_number() OVER (PARTITION BY source, sensor_id ORDER BY k) AS run FROM q)
SELECT source, sensor_id, min(hour) AS silent_from, max(hour) + INTERVAL 1 HOUR AS silent_to, count(*) AS hours
FROM g GROUP BY source, sensor_id, run
