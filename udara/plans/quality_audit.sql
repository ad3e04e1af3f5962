-- quality_audit: reference result in DuckDB SQL over the stored tables as views.
SELECT 'pm25' AS pollutant, count(*) AS rows, count(*) FILTER (WHERE pm25 IS NULL OR isnan(pm25)) AS nulls, count(*) FILTER (WHERE pm25 < 0 AND NOT isnan(pm25)) AS negatives, count(*) FILTER (WHERE pm25 = 0) AS zeros FROM readings
UNION ALL
SELECT 'pm10' AS pollutant, count(*) AS rows, count(*) FILTER (WHERE pm10 IS NULL OR isnan(pm10)) AS nulls, count(*) FILTER (WHERE pm10 < 0 AND NOT isnan(pm10)) AS negatives, count(*) FILTER (WHERE pm10 = 0) AS zeros FROM readings
UNION ALL
SELECT 'so2' AS pollutant, count(*) AS rows, count(*) FILTER (WHERE so2 IS NULL OR isnan(so2)) AS nulls, count(*) FILTER (WHERE so2 < 0 AND NOT isnan(so2)) AS negatives, count(*) FILTER (WHERE so2 = 0) AS zeros FROM readings
UNION ALL
SELECT 'co' AS pollutant, count(*) AS rows, count(*) FILTER (WHERE co IS NULL OR isnan(co)) AS nulls, count(*) FILTER (WHERE co < 0 AND NOT isnan(co)) AS negatives, count(*) FILTER (WHERE co = 0) AS zeros FROM readings
UNION ALL
SELECT 'no2' AS pollutant, count(*) AS rows, count(*) FILTER (WHERE no2 IS NULL OR isnan(no2)) AS nulls, count(*) FILTER (WHERE no2 < 0 AND NOT isnan(no2)) AS negatives, count(*) FILTER (WHERE no2 = 0) AS zeros FROM readings
UNION ALL
SELECT 'o3' AS pollutant, count(*) AS rows, count(*) FILTER (WHERE o3 IS NULL OR isnan(o3)) AS nulls, count(*) FILTER (WHERE o3 < 0 AND NOT isnan(o3)) AS negatives, count(*) FILTER (WHERE o3 = 0) AS zeros FROM readings
