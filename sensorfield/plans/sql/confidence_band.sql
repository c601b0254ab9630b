-- Hourly count, mean, sample deviation, standard error and 95 % band per static sensor.
WITH c AS (SELECT seq, ts, sensor_id, cpm FROM static_readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL AND isfinite(cpm)),
g AS (SELECT sensor_id, make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS bin_start,
        count(*) AS n, avg(cpm) AS mean, coalesce(stddev_samp(cpm), 0e0) AS std
      FROM c GROUP BY ALL)
SELECT sensor_id, bin_start, n, mean, std, std / sqrt(n) AS se,
       mean - 1.96e0 * std / sqrt(n) AS ci0, mean + 1.96e0 * std / sqrt(n) AS ci1 FROM g
