-- sensor_freeze: reference result in DuckDB SQL over the stored tables as views.
WITH cur AS (SELECT region_id, ts, pm25, pm10, so2, co, no2, o3, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, ts ORDER BY created_at DESC NULLS LAST, (CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END) DESC NULLS LAST, (CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) DESC NULLS LAST, (CASE WHEN isnan(so2) THEN NULL ELSE so2 END) DESC NULLS LAST, (CASE WHEN isnan(co) THEN NULL ELSE co END) DESC NULLS LAST, (CASE WHEN isnan(no2) THEN NULL ELSE no2 END) DESC NULLS LAST, (CASE WHEN isnan(o3) THEN NULL ELSE o3 END) DESC NULLS LAST) AS rn FROM readings) WHERE rn = 1),
lng AS (SELECT region_id, ts, 'pm25' AS pollutant, pm25 AS v FROM cur UNION ALL SELECT region_id, ts, 'pm10' AS pollutant, pm10 AS v FROM cur UNION ALL SELECT region_id, ts, 'so2' AS pollutant, so2 AS v FROM cur UNION ALL SELECT region_id, ts, 'co' AS pollutant, co AS v FROM cur UNION ALL SELECT region_id, ts, 'no2' AS pollutant, no2 AS v FROM cur UNION ALL SELECT region_id, ts, 'o3' AS pollutant, o3 AS v FROM cur),
fl AS (SELECT *, CASE WHEN v IS NOT NULL AND NOT isnan(v) AND lag(v) OVER w IS NOT NULL AND NOT isnan(lag(v) OVER w) AND v = lag(v) OVER w THEN 0 ELSE 1 END AS st
  FROM lng WINDOW w AS (PARTITION BY region_id, pollutant ORDER BY ts)),
rn AS (SELECT *, sum(st) OVER (PARTITION BY region_id, pollutant ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM fl),
ln AS (SELECT region_id, pollutant, run, count(*) AS len FROM rn WHERE v IS NOT NULL GROUP BY 1, 2, 3),
fz AS (SELECT region_id, pollutant, sum(len) AS freeze_hours FROM ln WHERE len >= 4 GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY pollutant ORDER BY freeze_hours DESC, region_id) AS rank FROM fz)
SELECT rk.pollutant, CAST(rk.rank AS INTEGER) AS rank, rk.region_id, g.region_name, CAST(rk.freeze_hours AS BIGINT) AS freeze_hours
FROM rk LEFT JOIN regions g ON g.region_id = rk.region_id WHERE rk.rank <= 5
