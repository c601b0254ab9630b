-- 0.99 quantile of finite positive stored mobile readings, at least 6.
WITH v AS (SELECT cpm FROM mobile_readings WHERE isfinite(cpm) AND cpm > 0)
SELECT count(*) AS n, greatest(coalesce(quantile_cont(cpm, 0.99), 6e0), 6e0) AS value FROM v
