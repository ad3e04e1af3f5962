-- live_accuracy: reference result in DuckDB SQL over the stored tables as views.
WITH a AS (SELECT max(validated_at) AS a FROM validations),
cur AS (SELECT region_id, ts, pm25, pm10, so2, co, no2, o3, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, ts ORDER BY created_at DESC NULLS LAST, (CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END) DESC NULLS LAST, (CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) DESC NULLS LAST, (CASE WHEN isnan(so2) THEN NULL ELSE so2 END) DESC NULLS LAST, (CASE WHEN isnan(co) THEN NULL ELSE co END) DESC NULLS LAST, (CASE WHEN isnan(no2) THEN NULL ELSE no2 END) DESC NULLS LAST, (CASE WHEN isnan(o3) THEN NULL ELSE o3 END) DESC NULLS LAST) AS rn FROM readings) WHERE rn = 1),
l AS (SELECT v.*, c.pm25, c.pm10, c.so2, c.co, c.no2, c.o3 FROM validations v JOIN cur c ON c.region_id = v.region_id AND c.ts = v.ts, a
  WHERE v.validated_at >= a.a - INTERVAL 24 HOUR AND v.validated_at <= a.a),
g AS (SELECT count(*) AS n_logs, avg(err_pm25) AS mae_pm25, avg(err_pm10) AS mae_pm10, avg(err_so2) AS mae_so2, avg(err_co) AS mae_co, avg(err_no2) AS mae_no2, avg(err_o3) AS mae_o3,
  avg(CASE WHEN (CASE WHEN err_pm25 IS NULL THEN 0 ELSE 1 END + CASE WHEN err_pm10 IS NULL THEN 0 ELSE 1 END + CASE WHEN err_so2 IS NULL THEN 0 ELSE 1 END + CASE WHEN err_co IS NULL THEN 0 ELSE 1 END + CASE WHEN err_no2 IS NULL THEN 0 ELSE 1 END + CASE WHEN err_o3 IS NULL THEN 0 ELSE 1 END) > 0 THEN (coalesce(err_pm25, 0) + coalesce(err_pm10, 0) + coalesce(err_so2, 0) + coalesce(err_co, 0) + coalesce(err_no2, 0) + coalesce(err_o3, 0)) / (CASE WHEN err_pm25 IS NULL THEN 0 ELSE 1 END + CASE WHEN err_pm10 IS NULL THEN 0 ELSE 1 END + CASE WHEN err_so2 IS NULL THEN 0 ELSE 1 END + CASE WHEN err_co IS NULL THEN 0 ELSE 1 END + CASE WHEN err_no2 IS NULL THEN 0 ELSE 1 END + CASE WHEN err_o3 IS NULL THEN 0 ELSE 1 END) END) AS pooled_mae,
  avg(CASE WHEN (CASE WHEN pm25 IS NULL THEN 0 ELSE 1 END + CASE WHEN pm10 IS NULL THEN 0 ELSE 1 END + CASE WHEN so2 IS NULL THEN 0 ELSE 1 END + CASE WHEN co IS NULL THEN 0 ELSE 1 END + CASE WHEN no2 IS NULL THEN 0 ELSE 1 END + CASE WHEN o3 IS NULL THEN 0 ELSE 1 END) > 0 THEN (coalesce(pm25, 0) + coalesce(pm10, 0) + coalesce(so2, 0) + coalesce(co, 0) + coalesce(no2, 0) + coalesce(o3, 0)) / (CASE WHEN pm25 IS NULL THEN 0 ELSE 1 END + CASE WHEN pm10 IS NULL THEN 0 ELSE 1 END + CASE WHEN so2 IS NULL THEN 0 ELSE 1 END + CASE WHEN co IS NULL THEN 0 ELSE 1 END + CASE WHEN no2 IS NULL THEN 0 ELSE 1 END + CASE WHEN o3 IS NULL THEN 0 ELSE 1 END) END) AS pooled_actual FROM l)
SELECT n_logs, CASE WHEN n_logs >= 10 THEN mae_pm25 END AS mae_pm25, CASE WHEN n_logs >= 10 THEN mae_pm10 END AS mae_pm10, CASE WHEN n_logs >= 10 THEN mae_so2 END AS mae_so2, CASE WHEN n_logs >= 10 THEN mae_co END AS mae_co, CASE WHEN n_logs >= 10 THEN mae_no2 END AS mae_no2, CASE WHEN n_logs >= 10 THEN mae_o3 END AS mae_o3,
  CASE WHEN n_logs >= 10 THEN pooled_mae END AS pooled_mae, CASE WHEN n_logs >= 10 THEN pooled_actual END AS pooled_actual,
  CASE WHEN n_logs >= 10 THEN 100 * (1 - 0.6 * (CASE WHEN pooled_actual > 0 THEN pooled_mae / pooled_actual ELSE 0.05 END)) END AS fit_score,
  CASE WHEN n_logs >= 10 THEN 1.25 * pooled_mae END AS index_mae_estimate, CASE WHEN n_logs >= 10 THEN 'OK' ELSE 'INSUFFICIENT_DATA' END AS status FROM g
