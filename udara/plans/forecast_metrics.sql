-- forecast_metrics: reference result in DuckDB SQL over the stored tables as views.
WITH cur AS (SELECT region_id, ts, pm25, pm10, so2, co, no2, o3, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, ts ORDER BY created_at DESC NULLS LAST, (CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END) DESC NULLS LAST, (CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) DESC NULLS LAST, (CASE WHEN isnan(so2) THEN NULL ELSE so2 END) DESC NULLS LAST, (CASE WHEN isnan(co) THEN NULL ELSE co END) DESC NULLS LAST, (CASE WHEN isnan(no2) THEN NULL ELSE no2 END) DESC NULLS LAST, (CASE WHEN isnan(o3) THEN NULL ELSE o3 END) DESC NULLS LAST) AS rn FROM readings) WHERE rn = 1),
d AS (SELECT forecast_id, region_id, model_id, issued_at, target_ts, pm25, pm10, so2, co, no2, o3, status FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, target_ts ORDER BY issued_at DESC NULLS LAST, model_id DESC, forecast_id DESC) AS rn
  FROM forecasts) WHERE rn = 1),
h AS (SELECT *, CAST(ceil(date_diff('microsecond', issued_at, target_ts) / 3.6e9) AS INTEGER) AS horizon FROM d),
pairs AS (SELECT h.region_id, h.target_ts, h.issued_at, h.horizon, 'pm25' AS pollutant, h.pm25 AS predicted, c.pm25 AS actual FROM h JOIN cur c ON c.region_id = h.region_id AND c.ts = h.target_ts WHERE h.horizon BETWEEN 1 AND 24 AND (h.pm25 IS NOT NULL AND NOT isnan(h.pm25)) AND (c.pm25 IS NOT NULL AND NOT isnan(c.pm25)) UNION ALL SELECT h.region_id, h.target_ts, h.issued_at, h.horizon, 'pm10' AS pollutant, h.pm10 AS predicted, c.pm10 AS actual FROM h JOIN cur c ON c.region_id = h.region_id AND c.ts = h.target_ts WHERE h.horizon BETWEEN 1 AND 24 AND (h.pm10 IS NOT NULL AND NOT isnan(h.pm10)) AND (c.pm10 IS NOT NULL AND NOT isnan(c.pm10)) UNION ALL SELECT h.region_id, h.target_ts, h.issued_at, h.horizon, 'so2' AS pollutant, h.so2 AS predicted, c.so2 AS actual FROM h JOIN cur c ON c.region_id = h.region_id AND c.ts = h.target_ts WHERE h.horizon BETWEEN 1 AND 24 AND (h.so2 IS NOT NULL AND NOT isnan(h.so2)) AND (c.so2 IS NOT NULL AND NOT isnan(c.so2)) UNION ALL SELECT h.region_id, h.target_ts, h.issued_at, h.horizon, 'co' AS pollutant, h.co AS predicted, c.co AS actual FROM h JOIN cur c ON c.region_id = h.region_id AND c.ts = h.target_ts WHERE h.horizon BETWEEN 1 AND 24 AND (h.co IS NOT NULL AND NOT isnan(h.co)) AND (c.co IS NOT NULL AND NOT isnan(c.co)) UNION ALL SELECT h.region_id, h.target_ts, h.issued_at, h.horizon, 'no2' AS pollutant, h.no2 AS predicted, c.no2 AS actual FROM h JOIN cur c ON c.region_id = h.region_id AND c.ts = h.target_ts WHERE h.horizon BETWEEN 1 AND 24 AND (h.no2 IS NOT NULL AND NOT isnan(h.no2)) AND (c.no2 IS NOT NULL AND NOT isnan(c.no2)) UNION ALL SELECT h.region_id, h.target_ts, h.issued_at, h.horizon, 'o3' AS pollutant, h.o3 AS predicted, c.o3 AS actual FROM h JOIN cur c ON c.region_id = h.region_id AND c.ts = h.target_ts WHERE h.horizon BETWEEN 1 AND 24 AND (h.o3 IS NOT NULL AND NOT isnan(h.o3)) AND (c.o3 IS NOT NULL AND NOT isnan(c.o3))),
byh AS (SELECT pollutant, horizon, count(*) AS n, avg(abs(predicted - actual)) AS mae,
  CASE WHEN var_pop(actual) * count(*) > 0 THEN 1 - sum((predicted - actual) * (predicted - actual)) / (var_pop(actual) * count(*)) END AS r2 FROM pairs GROUP BY 1, 2),
m AS (SELECT p.pollutant, count(*) AS n, avg(actual) AS mean_actual, avg(abs(predicted - actual)) AS mae, sqrt(avg((predicted - actual) * (predicted - actual))) AS rmse,
  (SELECT avg(r2) FROM byh WHERE byh.pollutant = p.pollutant) AS r2 FROM pairs p GROUP BY 1),
metrics AS (SELECT pollutant, n, mean_actual, mae, rmse, r2, CASE WHEN mean_actual = 0 THEN 0.0 ELSE 100 * mae / mean_actual END AS mape FROM m
  UNION ALL SELECT 'ALL', NULL, NULL, avg(mae), NULL, NULL, NULL FROM m)
SELECT * FROM metrics
