-- describe_pollutants: reference result in DuckDB SQL over the stored tables as views.
WITH vals AS (SELECT 'pm25' AS pollutant, pm25 AS value FROM readings WHERE pm25 IS NOT NULL AND NOT isnan(pm25) UNION ALL SELECT 'pm10' AS pollutant, pm10 AS value FROM readings WHERE pm10 IS NOT NULL AND NOT isnan(pm10) UNION ALL SELECT 'so2' AS pollutant, so2 AS value FROM readings WHERE so2 IS NOT NULL AND NOT isnan(so2) UNION ALL SELECT 'co' AS pollutant, co AS value FROM readings WHERE co IS NOT NULL AND NOT isnan(co) UNION ALL SELECT 'no2' AS pollutant, no2 AS value FROM readings WHERE no2 IS NOT NULL AND NOT isnan(no2) UNION ALL SELECT 'o3' AS pollutant, o3 AS value FROM readings WHERE o3 IS NOT NULL AND NOT isnan(o3)),
ps AS (SELECT unnest(['pm25','pm10','so2','co','no2','o3']) AS pollutant)
SELECT ps.pollutant, count(v.value) AS n, avg(v.value) AS mean, quantile_cont(v.value, 0.5) AS median, quantile_cont(v.value, 0.75) AS p75, max(v.value) AS max
FROM ps LEFT JOIN vals v ON v.pollutant = ps.pollutant GROUP BY ps.pollutant
