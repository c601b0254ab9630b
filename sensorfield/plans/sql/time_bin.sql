-- Each clean static reading with the start of its epoch-aligned hour.
WITH c AS (SELECT seq, ts, sensor_id, cpm FROM static_readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL AND isfinite(cpm))
SELECT seq, sensor_id, ts, make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS bin_start FROM c
