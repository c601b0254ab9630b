-- Landmark extent padded by 0.05 degrees.
SELECT min(lon) - 0.05e0 AS lon_min, max(lon) + 0.05e0 AS lon_max, min(lat) - 0.05e0 AS lat_min, max(lat) + 0.05e0 AS lat_max
FROM landmarks
