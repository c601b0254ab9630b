-- Hourly mean of non-negative readings times 60, summed per person.
WITH c AS (SELECT seq, ts, sensor_id, lon, lat, cpm, user_id FROM mobile_readings WHERE ts IS NOT NULL AND sensor_id BETWEEN 1 AND 50000 AND lon BETWEEN -120.0094e0 AND -119.6948e0 AND lat BETWEEN -0.00853e0 AND 0.23299e0 AND isfinite(cpm)),
p AS (SELECT lower(trim(user_id, ' ' || chr(9) || chr(10) || chr(13))) AS person, date_trunc('hour', ts) AS hour, sensor_id, greatest(cpm, 0e0) AS cpm FROM c),
k AS (SELECT * FROM p WHERE person NOT IN ('', 'na', 'n/a', 'nan', 'null', 'none')),
h AS (SELECT person, hour, 60 * avg(cpm) AS met FROM k GROUP BY ALL)
SELECT person, (SELECT count(DISTINCT sensor_id) FROM k WHERE k.person = h.person) AS units, count(*) AS hours, sum(met) AS exposure,
  arg_min(hour, (-round(met, 6), hour)) AS worst_hour, arg_min(met, (-round(met, 6), hour)) AS worst_exposure
FROM h GROUP BY person
