-- Stored mobile rows with an id from 1 to 50000.
SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE sensor_id BETWEEN 1 AND 50000
