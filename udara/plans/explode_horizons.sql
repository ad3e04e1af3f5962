-- explode_horizons: reference result in DuckDB SQL over the stored tables as views.
WITH a AS (SELECT date_trunc('hour', max(issued_at)) AS a FROM forecasts),
d AS (SELECT forecast_id, region_id, model_id, issued_at, target_ts, pm25, pm10, so2, co, no2, o3, status FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, target_ts ORDER BY issued_at DESC NULLS LAST, model_id DESC, forecast_id DESC) AS rn
  FROM forecasts) WHERE rn = 1),
w AS (SELECT d.* FROM d, a WHERE d.target_ts > a.a AND d.target_ts <= a.a + INTERVAL 24 HOUR),
arr AS (SELECT region_id, list(pm25 ORDER BY target_ts) FILTER (WHERE pm25 IS NOT NULL) AS a_pm25, list(pm10 ORDER BY target_ts) FILTER (WHERE pm10 IS NOT NULL) AS a_pm10, list(so2 ORDER BY target_ts) FILTER (WHERE so2 IS NOT NULL) AS a_so2, list(co ORDER BY target_ts) FILTER (WHERE co IS NOT NULL) AS a_co, list(no2 ORDER BY target_ts) FILTER (WHERE no2 IS NOT NULL) AS a_no2, list(o3 ORDER BY target_ts) FILTER (WHERE o3 IS NOT NULL) AS a_o3 FROM w GROUP BY region_id),
s AS (SELECT arr.*, CAST(step AS INTEGER) AS step FROM arr, range(1, 25) t(step))
SELECT region_id, step, (SELECT a FROM a) + step * INTERVAL 1 HOUR AS target_ts, greatest(coalesce(a_pm25[step], a_pm25[-1], 0.0), 0.0) AS pm25, greatest(coalesce(a_pm10[step], a_pm10[-1], 0.0), 0.0) AS pm10, greatest(coalesce(a_so2[step], a_so2[-1], 0.0), 0.0) AS so2, greatest(coalesce(a_co[step], a_co[-1], 0.0), 0.0) AS co, greatest(coalesce(a_no2[step], a_no2[-1], 0.0), 0.0) AS no2, greatest(coalesce(a_o3[step], a_o3[-1], 0.0), 0.0) AS o3 FROM s
