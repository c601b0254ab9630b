-- Running sum per static sensor against the mean of all clean readings before 2020-04-08.
WITH c AS (SELECT seq, ts, sensor_id, cpm FROM static_readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL AND isfinite(cpm)),
p AS (SELECT avg(cpm) AS baseline FROM c WHERE ts < TIMESTAMP '2020-04-08 00:00:00')
SELECT seq, sensor_id, ts, cpm, baseline,
  sum(cpm - baseline) OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cusum
FROM c CROSS JOIN p
