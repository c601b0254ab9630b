-- Clean static readings paired with every clean site of their counter.
WITH c AS (SELECT seq, ts, sensor_id, cpm FROM static_readings WHERE ts IS NOT NULL AND sensor_id IS NOT NULL AND isfinite(cpm)),
s AS (SELECT sensor_id, lon, lat FROM sensor_sites WHERE sensor_id IS NOT NULL
      AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0)
SELECT c.seq, c.sensor_id, c.ts, c.cpm, s.lon, s.lat FROM c JOIN s USING (sensor_id)
