-- latest_per_region: reference result in DuckDB SQL over the stored tables as views.
SELECT r.region_id, g.region_name, r.ts, r.pm25, r.pm10, r.so2, r.co, r.no2, r.o3 FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY ts DESC, created_at DESC NULLS LAST, (CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END) DESC NULLS LAST, (CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) DESC NULLS LAST, (CASE WHEN isnan(so2) THEN NULL ELSE so2 END) DESC NULLS LAST, (CASE WHEN isnan(co) THEN NULL ELSE co END) DESC NULLS LAST, (CASE WHEN isnan(no2) THEN NULL ELSE no2 END) DESC NULLS LAST, (CASE WHEN isnan(o3) THEN NULL ELSE o3 END) DESC NULLS LAST) AS rn FROM readings) r
LEFT JOIN regions g ON g.region_id = r.region_id WHERE rn = 1
