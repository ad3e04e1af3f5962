-- audit_forecasts: reference result in DuckDB SQL over the stored tables as views.
WITH cur AS (SELECT region_id, ts, pm25, pm10, so2, co, no2, o3, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, ts ORDER BY created_at DESC NULLS LAST, (CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END) DESC NULLS LAST, (CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) DESC NULLS LAST, (CASE WHEN isnan(so2) THEN NULL ELSE so2 END) DESC NULLS LAST, (CASE WHEN isnan(co) THEN NULL ELSE co END) DESC NULLS LAST, (CASE WHEN isnan(no2) THEN NULL ELSE no2 END) DESC NULLS LAST, (CASE WHEN isnan(o3) THEN NULL ELSE o3 END) DESC NULLS LAST) AS rn FROM readings) WHERE rn = 1)
SELECT f.forecast_id, f.region_id, c.ts, abs(f.pm25 - c.pm25) AS err_pm25, abs(f.pm10 - c.pm10) AS err_pm10, abs(f.so2 - c.so2) AS err_so2, abs(f.co - c.co) AS err_co, abs(f.no2 - c.no2) AS err_no2, abs(f.o3 - c.o3) AS err_o3
FROM forecasts f JOIN cur c ON c.region_id = f.region_id AND c.ts = f.target_ts
WHERE NOT EXISTS (SELECT 1 FROM validations v WHERE v.forecast_id = f.forecast_id)
  AND (f.pm25 IS NOT NULL AND NOT isnan(f.pm25)) AND (c.pm25 IS NOT NULL AND NOT isnan(c.pm25)) AND (f.pm10 IS NOT NULL AND NOT isnan(f.pm10)) AND (c.pm10 IS NOT NULL AND NOT isnan(c.pm10)) AND (f.so2 IS NOT NULL AND NOT isnan(f.so2)) AND (c.so2 IS NOT NULL AND NOT isnan(c.so2)) AND (f.co IS NOT NULL AND NOT isnan(f.co)) AND (c.co IS NOT NULL AND NOT isnan(c.co)) AND (f.no2 IS NOT NULL AND NOT isnan(f.no2)) AND (c.no2 IS NOT NULL AND NOT isnan(c.no2)) AND (f.o3 IS NOT NULL AND NOT isnan(f.o3)) AND (c.o3 IS NOT NULL AND NOT isnan(c.o3))
