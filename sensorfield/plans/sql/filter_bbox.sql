-- Stored mobile rows positioned inside the valid box.
SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings
WHERE lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0
