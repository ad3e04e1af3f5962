-- recent_readings: reference result in DuckDB SQL over the stored tables as views.
WITH a AS (SELECT date_trunc('hour', max(ts)) AS a FROM readings)
SELECT region_id, ts, pm25, pm10, so2, co, no2, o3 FROM readings, a WHERE ts >= a.a - INTERVAL 96 HOUR AND ts <= a.a
