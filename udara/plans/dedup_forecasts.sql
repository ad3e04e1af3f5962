-- dedup_forecasts: reference result in DuckDB SQL over the stored tables as views.
SELECT forecast_id, region_id, model_id, issued_at, target_ts, pm25, pm10, so2, co, no2, o3, status FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, target_ts ORDER BY issued_at DESC NULLS LAST, model_id DESC, forecast_id DESC) AS rn
  FROM forecasts) WHERE rn = 1
