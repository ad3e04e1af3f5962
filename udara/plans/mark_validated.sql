-- mark_validated: reference result in DuckDB SQL over the stored tables as views.
SELECT f.forecast_id, CASE WHEN v.forecast_id IS NOT NULL THEN 'VALIDATED' ELSE f.status END AS status,
  (CASE WHEN v.forecast_id IS NOT NULL THEN 'VALIDATED' ELSE f.status END) IS DISTINCT FROM f.status AS changed
FROM forecasts f LEFT JOIN (SELECT DISTINCT forecast_id FROM validations) v ON v.forecast_id = f.forecast_id
