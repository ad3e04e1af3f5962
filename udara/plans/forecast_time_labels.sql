-- forecast_time_labels: reference result in DuckDB SQL over the stored tables as views.
WITH a AS (SELECT date_trunc('hour', max(issued_at)) AS a FROM forecasts)
SELECT forecast_id, date_trunc('hour', target_ts) AS hour_ts, strftime(date_trunc('hour', target_ts) + INTERVAL 7 HOUR, '%H:00') AS hour_label,
  strftime(date_trunc('hour', target_ts) + INTERVAL 7 HOUR, '%d %b') AS date_label,
  CAST(date_diff('hour', a.a, date_trunc('hour', target_ts)) AS BIGINT) AS hours_ahead,
  CASE WHEN CAST(date_trunc('hour', target_ts) + INTERVAL 7 HOUR AS DATE) = CAST(a.a + INTERVAL 7 HOUR AS DATE) THEN 'Hari Ini' ELSE 'Besok' END AS day_label
FROM forecasts, a
