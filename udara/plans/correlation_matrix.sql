-- correlation_matrix: reference result in DuckDB SQL over the stored tables as views.
SELECT 'pm25' AS a, 'pm25' AS b, count(*) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm25 IS NOT NULL AND NOT isnan(pm25)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm25 IS NOT NULL AND NOT isnan(pm25)) >= 2 AND stddev_pop(pm25) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm25 IS NOT NULL AND NOT isnan(pm25)) > 0 AND stddev_pop(pm25) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm25 IS NOT NULL AND NOT isnan(pm25)) > 0 THEN 1.0 END AS r FROM readings
UNION ALL
SELECT 'pm25' AS a, 'pm10' AS b, count(*) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm10 IS NOT NULL AND NOT isnan(pm10)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm10 IS NOT NULL AND NOT isnan(pm10)) >= 2 AND stddev_pop(pm25) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm10 IS NOT NULL AND NOT isnan(pm10)) > 0 AND stddev_pop(pm10) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm10 IS NOT NULL AND NOT isnan(pm10)) > 0 THEN covar_pop(pm25, pm10) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm10 IS NOT NULL AND NOT isnan(pm10)) / (stddev_pop(pm25) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm10 IS NOT NULL AND NOT isnan(pm10)) * stddev_pop(pm10) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm10 IS NOT NULL AND NOT isnan(pm10))) END AS r FROM readings
UNION ALL
SELECT 'pm25' AS a, 'so2' AS b, count(*) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND so2 IS NOT NULL AND NOT isnan(so2)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND so2 IS NOT NULL AND NOT isnan(so2)) >= 2 AND stddev_pop(pm25) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND so2 IS NOT NULL AND NOT isnan(so2)) > 0 AND stddev_pop(so2) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND so2 IS NOT NULL AND NOT isnan(so2)) > 0 THEN covar_pop(pm25, so2) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND so2 IS NOT NULL AND NOT isnan(so2)) / (stddev_pop(pm25) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND so2 IS NOT NULL AND NOT isnan(so2)) * stddev_pop(so2) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND so2 IS NOT NULL AND NOT isnan(so2))) END AS r FROM readings
UNION ALL
SELECT 'pm25' AS a, 'co' AS b, count(*) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND co IS NOT NULL AND NOT isnan(co)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND co IS NOT NULL AND NOT isnan(co)) >= 2 AND stddev_pop(pm25) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND co IS NOT NULL AND NOT isnan(co)) > 0 AND stddev_pop(co) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND co IS NOT NULL AND NOT isnan(co)) > 0 THEN covar_pop(pm25, co) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND co IS NOT NULL AND NOT isnan(co)) / (stddev_pop(pm25) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND co IS NOT NULL AND NOT isnan(co)) * stddev_pop(co) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND co IS NOT NULL AND NOT isnan(co))) END AS r FROM readings
UNION ALL
SELECT 'pm25' AS a, 'no2' AS b, count(*) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND no2 IS NOT NULL AND NOT isnan(no2)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND no2 IS NOT NULL AND NOT isnan(no2)) >= 2 AND stddev_pop(pm25) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND no2 IS NOT NULL AND NOT isnan(no2)) > 0 AND stddev_pop(no2) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND no2 IS NOT NULL AND NOT isnan(no2)) > 0 THEN covar_pop(pm25, no2) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND no2 IS NOT NULL AND NOT isnan(no2)) / (stddev_pop(pm25) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND no2 IS NOT NULL AND NOT isnan(no2)) * stddev_pop(no2) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND no2 IS NOT NULL AND NOT isnan(no2))) END AS r FROM readings
UNION ALL
SELECT 'pm25' AS a, 'o3' AS b, count(*) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND o3 IS NOT NULL AND NOT isnan(o3)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND o3 IS NOT NULL AND NOT isnan(o3)) >= 2 AND stddev_pop(pm25) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND o3 IS NOT NULL AND NOT isnan(o3)) > 0 AND stddev_pop(o3) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND o3 IS NOT NULL AND NOT isnan(o3)) > 0 THEN covar_pop(pm25, o3) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND o3 IS NOT NULL AND NOT isnan(o3)) / (stddev_pop(pm25) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND o3 IS NOT NULL AND NOT isnan(o3)) * stddev_pop(o3) FILTER (WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND o3 IS NOT NULL AND NOT isnan(o3))) END AS r FROM readings
UNION ALL
SELECT 'pm10' AS a, 'pm25' AS b, count(*) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND pm25 IS NOT NULL AND NOT isnan(pm25)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND pm25 IS NOT NULL AND NOT isnan(pm25)) >= 2 AND stddev_pop(pm10) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND pm25 IS NOT NULL AND NOT isnan(pm25)) > 0 AND stddev_pop(pm25) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND pm25 IS NOT NULL AND NOT isnan(pm25)) > 0 THEN covar_pop(pm10, pm25) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND pm25 IS NOT NULL AND NOT isnan(pm25)) / (stddev_pop(pm10) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND pm25 IS NOT NULL AND NOT isnan(pm25)) * stddev_pop(pm25) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND pm25 IS NOT NULL AND NOT isnan(pm25))) END AS r FROM readings
UNION ALL
SELECT 'pm10' AS a, 'pm10' AS b, count(*) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND pm10 IS NOT NULL AND NOT isnan(pm10)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND pm10 IS NOT NULL AND NOT isnan(pm10)) >= 2 AND stddev_pop(pm10) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND pm10 IS NOT NULL AND NOT isnan(pm10)) > 0 AND stddev_pop(pm10) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND pm10 IS NOT NULL AND NOT isnan(pm10)) > 0 THEN 1.0 END AS r FROM readings
UNION ALL
SELECT 'pm10' AS a, 'so2' AS b, count(*) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND so2 IS NOT NULL AND NOT isnan(so2)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND so2 IS NOT NULL AND NOT isnan(so2)) >= 2 AND stddev_pop(pm10) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND so2 IS NOT NULL AND NOT isnan(so2)) > 0 AND stddev_pop(so2) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND so2 IS NOT NULL AND NOT isnan(so2)) > 0 THEN covar_pop(pm10, so2) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND so2 IS NOT NULL AND NOT isnan(so2)) / (stddev_pop(pm10) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND so2 IS NOT NULL AND NOT isnan(so2)) * stddev_pop(so2) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND so2 IS NOT NULL AND NOT isnan(so2))) END AS r FROM readings
UNION ALL
SELECT 'pm10' AS a, 'co' AS b, count(*) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND co IS NOT NULL AND NOT isnan(co)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND co IS NOT NULL AND NOT isnan(co)) >= 2 AND stddev_pop(pm10) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND co IS NOT NULL AND NOT isnan(co)) > 0 AND stddev_pop(co) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND co IS NOT NULL AND NOT isnan(co)) > 0 THEN covar_pop(pm10, co) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND co IS NOT NULL AND NOT isnan(co)) / (stddev_pop(pm10) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND co IS NOT NULL AND NOT isnan(co)) * stddev_pop(co) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND co IS NOT NULL AND NOT isnan(co))) END AS r FROM readings
UNION ALL
SELECT 'pm10' AS a, 'no2' AS b, count(*) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND no2 IS NOT NULL AND NOT isnan(no2)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND no2 IS NOT NULL AND NOT isnan(no2)) >= 2 AND stddev_pop(pm10) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND no2 IS NOT NULL AND NOT isnan(no2)) > 0 AND stddev_pop(no2) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND no2 IS NOT NULL AND NOT isnan(no2)) > 0 THEN covar_pop(pm10, no2) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND no2 IS NOT NULL AND NOT isnan(no2)) / (stddev_pop(pm10) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND no2 IS NOT NULL AND NOT isnan(no2)) * stddev_pop(no2) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND no2 IS NOT NULL AND NOT isnan(no2))) END AS r FROM readings
UNION ALL
SELECT 'pm10' AS a, 'o3' AS b, count(*) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND o3 IS NOT NULL AND NOT isnan(o3)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND o3 IS NOT NULL AND NOT isnan(o3)) >= 2 AND stddev_pop(pm10) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND o3 IS NOT NULL AND NOT isnan(o3)) > 0 AND stddev_pop(o3) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND o3 IS NOT NULL AND NOT isnan(o3)) > 0 THEN covar_pop(pm10, o3) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND o3 IS NOT NULL AND NOT isnan(o3)) / (stddev_pop(pm10) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND o3 IS NOT NULL AND NOT isnan(o3)) * stddev_pop(o3) FILTER (WHERE pm10 IS NOT NULL AND NOT isnan(pm10) AND o3 IS NOT NULL AND NOT isnan(o3))) END AS r FROM readings
UNION ALL
SELECT 'so2' AS a, 'pm25' AS b, count(*) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND pm25 IS NOT NULL AND NOT isnan(pm25)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND pm25 IS NOT NULL AND NOT isnan(pm25)) >= 2 AND stddev_pop(so2) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND pm25 IS NOT NULL AND NOT isnan(pm25)) > 0 AND stddev_pop(pm25) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND pm25 IS NOT NULL AND NOT isnan(pm25)) > 0 THEN covar_pop(so2, pm25) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND pm25 IS NOT NULL AND NOT isnan(pm25)) / (stddev_pop(so2) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND pm25 IS NOT NULL AND NOT isnan(pm25)) * stddev_pop(pm25) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND pm25 IS NOT NULL AND NOT isnan(pm25))) END AS r FROM readings
UNION ALL
SELECT 'so2' AS a, 'pm10' AS b, count(*) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND pm10 IS NOT NULL AND NOT isnan(pm10)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND pm10 IS NOT NULL AND NOT isnan(pm10)) >= 2 AND stddev_pop(so2) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND pm10 IS NOT NULL AND NOT isnan(pm10)) > 0 AND stddev_pop(pm10) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND pm10 IS NOT NULL AND NOT isnan(pm10)) > 0 THEN covar_pop(so2, pm10) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND pm10 IS NOT NULL AND NOT isnan(pm10)) / (stddev_pop(so2) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND pm10 IS NOT NULL AND NOT isnan(pm10)) * stddev_pop(pm10) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND pm10 IS NOT NULL AND NOT isnan(pm10))) END AS r FROM readings
UNION ALL
SELECT 'so2' AS a, 'so2' AS b, count(*) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND so2 IS NOT NULL AND NOT isnan(so2)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND so2 IS NOT NULL AND NOT isnan(so2)) >= 2 AND stddev_pop(so2) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND so2 IS NOT NULL AND NOT isnan(so2)) > 0 AND stddev_pop(so2) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND so2 IS NOT NULL AND NOT isnan(so2)) > 0 THEN 1.0 END AS r FROM readings
UNION ALL
SELECT 'so2' AS a, 'co' AS b, count(*) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND co IS NOT NULL AND NOT isnan(co)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND co IS NOT NULL AND NOT isnan(co)) >= 2 AND stddev_pop(so2) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND co IS NOT NULL AND NOT isnan(co)) > 0 AND stddev_pop(co) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND co IS NOT NULL AND NOT isnan(co)) > 0 THEN covar_pop(so2, co) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND co IS NOT NULL AND NOT isnan(co)) / (stddev_pop(so2) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND co IS NOT NULL AND NOT isnan(co)) * stddev_pop(co) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND co IS NOT NULL AND NOT isnan(co))) END AS r FROM readings
UNION ALL
SELECT 'so2' AS a, 'no2' AS b, count(*) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND no2 IS NOT NULL AND NOT isnan(no2)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND no2 IS NOT NULL AND NOT isnan(no2)) >= 2 AND stddev_pop(so2) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND no2 IS NOT NULL AND NOT isnan(no2)) > 0 AND stddev_pop(no2) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND no2 IS NOT NULL AND NOT isnan(no2)) > 0 THEN covar_pop(so2, no2) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND no2 IS NOT NULL AND NOT isnan(no2)) / (stddev_pop(so2) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND no2 IS NOT NULL AND NOT isnan(no2)) * stddev_pop(no2) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND no2 IS NOT NULL AND NOT isnan(no2))) END AS r FROM readings
UNION ALL
SELECT 'so2' AS a, 'o3' AS b, count(*) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND o3 IS NOT NULL AND NOT isnan(o3)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND o3 IS NOT NULL AND NOT isnan(o3)) >= 2 AND stddev_pop(so2) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND o3 IS NOT NULL AND NOT isnan(o3)) > 0 AND stddev_pop(o3) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND o3 IS NOT NULL AND NOT isnan(o3)) > 0 THEN covar_pop(so2, o3) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND o3 IS NOT NULL AND NOT isnan(o3)) / (stddev_pop(so2) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND o3 IS NOT NULL AND NOT isnan(o3)) * stddev_pop(o3) FILTER (WHERE so2 IS NOT NULL AND NOT isnan(so2) AND o3 IS NOT NULL AND NOT isnan(o3))) END AS r FROM readings
UNION ALL
SELECT 'co' AS a, 'pm25' AS b, count(*) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND pm25 IS NOT NULL AND NOT isnan(pm25)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND pm25 IS NOT NULL AND NOT isnan(pm25)) >= 2 AND stddev_pop(co) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND pm25 IS NOT NULL AND NOT isnan(pm25)) > 0 AND stddev_pop(pm25) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND pm25 IS NOT NULL AND NOT isnan(pm25)) > 0 THEN covar_pop(co, pm25) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND pm25 IS NOT NULL AND NOT isnan(pm25)) / (stddev_pop(co) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND pm25 IS NOT NULL AND NOT isnan(pm25)) * stddev_pop(pm25) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND pm25 IS NOT NULL AND NOT isnan(pm25))) END AS r FROM readings
UNION ALL
SELECT 'co' AS a, 'pm10' AS b, count(*) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND pm10 IS NOT NULL AND NOT isnan(pm10)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND pm10 IS NOT NULL AND NOT isnan(pm10)) >= 2 AND stddev_pop(co) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND pm10 IS NOT NULL AND NOT isnan(pm10)) > 0 AND stddev_pop(pm10) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND pm10 IS NOT NULL AND NOT isnan(pm10)) > 0 THEN covar_pop(co, pm10) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND pm10 IS NOT NULL AND NOT isnan(pm10)) / (stddev_pop(co) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND pm10 IS NOT NULL AND NOT isnan(pm10)) * stddev_pop(pm10) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND pm10 IS NOT NULL AND NOT isnan(pm10))) END AS r FROM readings
UNION ALL
SELECT 'co' AS a, 'so2' AS b, count(*) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND so2 IS NOT NULL AND NOT isnan(so2)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND so2 IS NOT NULL AND NOT isnan(so2)) >= 2 AND stddev_pop(co) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND so2 IS NOT NULL AND NOT isnan(so2)) > 0 AND stddev_pop(so2) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND so2 IS NOT NULL AND NOT isnan(so2)) > 0 THEN covar_pop(co, so2) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND so2 IS NOT NULL AND NOT isnan(so2)) / (stddev_pop(co) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND so2 IS NOT NULL AND NOT isnan(so2)) * stddev_pop(so2) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND so2 IS NOT NULL AND NOT isnan(so2))) END AS r FROM readings
UNION ALL
SELECT 'co' AS a, 'co' AS b, count(*) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND co IS NOT NULL AND NOT isnan(co)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND co IS NOT NULL AND NOT isnan(co)) >= 2 AND stddev_pop(co) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND co IS NOT NULL AND NOT isnan(co)) > 0 AND stddev_pop(co) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND co IS NOT NULL AND NOT isnan(co)) > 0 THEN 1.0 END AS r FROM readings
UNION ALL
SELECT 'co' AS a, 'no2' AS b, count(*) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND no2 IS NOT NULL AND NOT isnan(no2)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND no2 IS NOT NULL AND NOT isnan(no2)) >= 2 AND stddev_pop(co) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND no2 IS NOT NULL AND NOT isnan(no2)) > 0 AND stddev_pop(no2) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND no2 IS NOT NULL AND NOT isnan(no2)) > 0 THEN covar_pop(co, no2) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND no2 IS NOT NULL AND NOT isnan(no2)) / (stddev_pop(co) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND no2 IS NOT NULL AND NOT isnan(no2)) * stddev_pop(no2) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND no2 IS NOT NULL AND NOT isnan(no2))) END AS r FROM readings
UNION ALL
SELECT 'co' AS a, 'o3' AS b, count(*) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND o3 IS NOT NULL AND NOT isnan(o3)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND o3 IS NOT NULL AND NOT isnan(o3)) >= 2 AND stddev_pop(co) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND o3 IS NOT NULL AND NOT isnan(o3)) > 0 AND stddev_pop(o3) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND o3 IS NOT NULL AND NOT isnan(o3)) > 0 THEN covar_pop(co, o3) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND o3 IS NOT NULL AND NOT isnan(o3)) / (stddev_pop(co) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND o3 IS NOT NULL AND NOT isnan(o3)) * stddev_pop(o3) FILTER (WHERE co IS NOT NULL AND NOT isnan(co) AND o3 IS NOT NULL AND NOT isnan(o3))) END AS r FROM readings
UNION ALL
SELECT 'no2' AS a, 'pm25' AS b, count(*) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND pm25 IS NOT NULL AND NOT isnan(pm25)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND pm25 IS NOT NULL AND NOT isnan(pm25)) >= 2 AND stddev_pop(no2) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND pm25 IS NOT NULL AND NOT isnan(pm25)) > 0 AND stddev_pop(pm25) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND pm25 IS NOT NULL AND NOT isnan(pm25)) > 0 THEN covar_pop(no2, pm25) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND pm25 IS NOT NULL AND NOT isnan(pm25)) / (stddev_pop(no2) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND pm25 IS NOT NULL AND NOT isnan(pm25)) * stddev_pop(pm25) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND pm25 IS NOT NULL AND NOT isnan(pm25))) END AS r FROM readings
UNION ALL
SELECT 'no2' AS a, 'pm10' AS b, count(*) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND pm10 IS NOT NULL AND NOT isnan(pm10)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND pm10 IS NOT NULL AND NOT isnan(pm10)) >= 2 AND stddev_pop(no2) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND pm10 IS NOT NULL AND NOT isnan(pm10)) > 0 AND stddev_pop(pm10) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND pm10 IS NOT NULL AND NOT isnan(pm10)) > 0 THEN covar_pop(no2, pm10) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND pm10 IS NOT NULL AND NOT isnan(pm10)) / (stddev_pop(no2) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND pm10 IS NOT NULL AND NOT isnan(pm10)) * stddev_pop(pm10) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND pm10 IS NOT NULL AND NOT isnan(pm10))) END AS r FROM readings
UNION ALL
SELECT 'no2' AS a, 'so2' AS b, count(*) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND so2 IS NOT NULL AND NOT isnan(so2)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND so2 IS NOT NULL AND NOT isnan(so2)) >= 2 AND stddev_pop(no2) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND so2 IS NOT NULL AND NOT isnan(so2)) > 0 AND stddev_pop(so2) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND so2 IS NOT NULL AND NOT isnan(so2)) > 0 THEN covar_pop(no2, so2) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND so2 IS NOT NULL AND NOT isnan(so2)) / (stddev_pop(no2) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND so2 IS NOT NULL AND NOT isnan(so2)) * stddev_pop(so2) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND so2 IS NOT NULL AND NOT isnan(so2))) END AS r FROM readings
UNION ALL
SELECT 'no2' AS a, 'co' AS b, count(*) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND co IS NOT NULL AND NOT isnan(co)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND co IS NOT NULL AND NOT isnan(co)) >= 2 AND stddev_pop(no2) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND co IS NOT NULL AND NOT isnan(co)) > 0 AND stddev_pop(co) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND co IS NOT NULL AND NOT isnan(co)) > 0 THEN covar_pop(no2, co) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND co IS NOT NULL AND NOT isnan(co)) / (stddev_pop(no2) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND co IS NOT NULL AND NOT isnan(co)) * stddev_pop(co) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND co IS NOT NULL AND NOT isnan(co))) END AS r FROM readings
UNION ALL
SELECT 'no2' AS a, 'no2' AS b, count(*) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND no2 IS NOT NULL AND NOT isnan(no2)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND no2 IS NOT NULL AND NOT isnan(no2)) >= 2 AND stddev_pop(no2) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND no2 IS NOT NULL AND NOT isnan(no2)) > 0 AND stddev_pop(no2) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND no2 IS NOT NULL AND NOT isnan(no2)) > 0 THEN 1.0 END AS r FROM readings
UNION ALL
SELECT 'no2' AS a, 'o3' AS b, count(*) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND o3 IS NOT NULL AND NOT isnan(o3)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND o3 IS NOT NULL AND NOT isnan(o3)) >= 2 AND stddev_pop(no2) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND o3 IS NOT NULL AND NOT isnan(o3)) > 0 AND stddev_pop(o3) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND o3 IS NOT NULL AND NOT isnan(o3)) > 0 THEN covar_pop(no2, o3) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND o3 IS NOT NULL AND NOT isnan(o3)) / (stddev_pop(no2) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND o3 IS NOT NULL AND NOT isnan(o3)) * stddev_pop(o3) FILTER (WHERE no2 IS NOT NULL AND NOT isnan(no2) AND o3 IS NOT NULL AND NOT isnan(o3))) END AS r FROM readings
UNION ALL
SELECT 'o3' AS a, 'pm25' AS b, count(*) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND pm25 IS NOT NULL AND NOT isnan(pm25)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND pm25 IS NOT NULL AND NOT isnan(pm25)) >= 2 AND stddev_pop(o3) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND pm25 IS NOT NULL AND NOT isnan(pm25)) > 0 AND stddev_pop(pm25) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND pm25 IS NOT NULL AND NOT isnan(pm25)) > 0 THEN covar_pop(o3, pm25) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND pm25 IS NOT NULL AND NOT isnan(pm25)) / (stddev_pop(o3) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND pm25 IS NOT NULL AND NOT isnan(pm25)) * stddev_pop(pm25) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND pm25 IS NOT NULL AND NOT isnan(pm25))) END AS r FROM readings
UNION ALL
SELECT 'o3' AS a, 'pm10' AS b, count(*) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND pm10 IS NOT NULL AND NOT isnan(pm10)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND pm10 IS NOT NULL AND NOT isnan(pm10)) >= 2 AND stddev_pop(o3) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND pm10 IS NOT NULL AND NOT isnan(pm10)) > 0 AND stddev_pop(pm10) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND pm10 IS NOT NULL AND NOT isnan(pm10)) > 0 THEN covar_pop(o3, pm10) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND pm10 IS NOT NULL AND NOT isnan(pm10)) / (stddev_pop(o3) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND pm10 IS NOT NULL AND NOT isnan(pm10)) * stddev_pop(pm10) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND pm10 IS NOT NULL AND NOT isnan(pm10))) END AS r FROM readings
UNION ALL
SELECT 'o3' AS a, 'so2' AS b, count(*) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND so2 IS NOT NULL AND NOT isnan(so2)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND so2 IS NOT NULL AND NOT isnan(so2)) >= 2 AND stddev_pop(o3) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND so2 IS NOT NULL AND NOT isnan(so2)) > 0 AND stddev_pop(so2) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND so2 IS NOT NULL AND NOT isnan(so2)) > 0 THEN covar_pop(o3, so2) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND so2 IS NOT NULL AND NOT isnan(so2)) / (stddev_pop(o3) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND so2 IS NOT NULL AND NOT isnan(so2)) * stddev_pop(so2) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND so2 IS NOT NULL AND NOT isnan(so2))) END AS r FROM readings
UNION ALL
SELECT 'o3' AS a, 'co' AS b, count(*) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND co IS NOT NULL AND NOT isnan(co)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND co IS NOT NULL AND NOT isnan(co)) >= 2 AND stddev_pop(o3) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND co IS NOT NULL AND NOT isnan(co)) > 0 AND stddev_pop(co) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND co IS NOT NULL AND NOT isnan(co)) > 0 THEN covar_pop(o3, co) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND co IS NOT NULL AND NOT isnan(co)) / (stddev_pop(o3) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND co IS NOT NULL AND NOT isnan(co)) * stddev_pop(co) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND co IS NOT NULL AND NOT isnan(co))) END AS r FROM readings
UNION ALL
SELECT 'o3' AS a, 'no2' AS b, count(*) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND no2 IS NOT NULL AND NOT isnan(no2)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND no2 IS NOT NULL AND NOT isnan(no2)) >= 2 AND stddev_pop(o3) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND no2 IS NOT NULL AND NOT isnan(no2)) > 0 AND stddev_pop(no2) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND no2 IS NOT NULL AND NOT isnan(no2)) > 0 THEN covar_pop(o3, no2) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND no2 IS NOT NULL AND NOT isnan(no2)) / (stddev_pop(o3) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND no2 IS NOT NULL AND NOT isnan(no2)) * stddev_pop(no2) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND no2 IS NOT NULL AND NOT isnan(no2))) END AS r FROM readings
UNION ALL
SELECT 'o3' AS a, 'o3' AS b, count(*) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND o3 IS NOT NULL AND NOT isnan(o3)) AS pairs,
  CASE WHEN count(*) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND o3 IS NOT NULL AND NOT isnan(o3)) >= 2 AND stddev_pop(o3) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND o3 IS NOT NULL AND NOT isnan(o3)) > 0 AND stddev_pop(o3) FILTER (WHERE o3 IS NOT NULL AND NOT isnan(o3) AND o3 IS NOT NULL AND NOT isnan(o3)) > 0 THEN 1.0 END AS r FROM readings
