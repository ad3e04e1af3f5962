-- clean_readings: reference result in DuckDB SQL over the stored tables as views.
SELECT region_id, ts, CASE WHEN isnan(pm25) OR pm25 < 0 THEN NULL ELSE pm25 END AS pm25, CASE WHEN isnan(pm10) OR pm10 < 0 THEN NULL ELSE pm10 END AS pm10, CASE WHEN isnan(so2) OR so2 < 0 THEN NULL ELSE so2 END AS so2, CASE WHEN isnan(co) OR co < 0 THEN NULL ELSE co END AS co, CASE WHEN isnan(no2) OR no2 < 0 THEN NULL ELSE no2 END AS no2, CASE WHEN isnan(o3) OR o3 < 0 THEN NULL ELSE o3 END AS o3, created_at
FROM (SELECT region_id, ts, pm25, pm10, so2, co, no2, o3, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, ts ORDER BY created_at DESC NULLS LAST, (CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END) DESC NULLS LAST, (CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) DESC NULLS LAST, (CASE WHEN isnan(so2) THEN NULL ELSE so2 END) DESC NULLS LAST, (CASE WHEN isnan(co) THEN NULL ELSE co END) DESC NULLS LAST, (CASE WHEN isnan(no2) THEN NULL ELSE no2 END) DESC NULLS LAST, (CASE WHEN isnan(o3) THEN NULL ELSE o3 END) DESC NULLS LAST) AS rn FROM readings) WHERE rn = 1) c
