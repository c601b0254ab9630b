-- Clean static readings tagged with the half-open night interval holding them.
WITH c AS (SELECT seq, ts, sensor_id, cpm FROM static_readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL AND isfinite(cpm)),
n(interval_id, s, e) AS (VALUES
  (1, TIMESTAMP '2020-04-06 00:00:00', TIMESTAMP '2020-04-06 06:00:00'),
  (2, TIMESTAMP '2020-04-06 18:00:00', TIMESTAMP '2020-04-07 06:00:00'),
  (3, TIMESTAMP '2020-04-07 18:00:00', TIMESTAMP '2020-04-08 06:00:00'),
  (4, TIMESTAMP '2020-04-08 18:00:00', TIMESTAMP '2020-04-09 06:00:00'),
  (5, TIMESTAMP '2020-04-09 18:00:00', TIMESTAMP '2020-04-10 06:00:00'),
  (6, TIMESTAMP '2020-04-10 18:00:00', TIMESTAMP '2020-04-10 23:59:59'))
SELECT c.seq, c.sensor_id, c.ts, n.interval_id, n.interval_id IS NOT NULL AS night
FROM c LEFT JOIN n ON c.ts >= n.s AND c.ts < n.e
