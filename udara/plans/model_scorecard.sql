-- model_scorecard: reference result in DuckDB SQL over the stored tables as views.
WITH clean AS (SELECT region_id, ts, CASE WHEN isnan(pm25) OR pm25 < 0 THEN NULL ELSE pm25 END AS pm25, CASE WHEN isnan(pm10) OR pm10 < 0 THEN NULL ELSE pm10 END AS pm10, CASE WHEN isnan(so2) OR so2 < 0 THEN NULL ELSE so2 END AS so2, CASE WHEN isnan(co) OR co < 0 THEN NULL ELSE co END AS co, CASE WHEN isnan(no2) OR no2 < 0 THEN NULL ELSE no2 END AS no2, CASE WHEN isnan(o3) OR o3 < 0 THEN NULL ELSE o3 END AS o3, created_at
FROM (SELECT region_id, ts, pm25, pm10, so2, co, no2, o3, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, ts ORDER BY created_at DESC NULLS LAST, (CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END) DESC NULLS LAST, (CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) DESC NULLS LAST, (CASE WHEN isnan(so2) THEN NULL ELSE so2 END) DESC NULLS LAST, (CASE WHEN isnan(co) THEN NULL ELSE co END) DESC NULLS LAST, (CASE WHEN isnan(no2) THEN NULL ELSE no2 END) DESC NULLS LAST, (CASE WHEN isnan(o3) THEN NULL ELSE o3 END) DESC NULLS LAST) AS rn FROM readings) WHERE rn = 1) c),
known AS (SELECT region_id, ts, 'pm25' AS pollutant, pm25 AS v FROM clean UNION ALL
  SELECT region_id, ts, 'pm10' AS pollutant, pm10 AS v FROM clean UNION ALL
  SELECT region_id, ts, 'so2' AS pollutant, so2 AS v FROM clean UNION ALL
  SELECT region_id, ts, 'co' AS pollutant, co AS v FROM clean UNION ALL
  SELECT region_id, ts, 'no2' AS pollutant, no2 AS v FROM clean UNION ALL
  SELECT region_id, ts, 'o3' AS pollutant, o3 AS v FROM clean),
ahead AS (SELECT region_id, model_id, issued_at, target_ts, 'pm25' AS pollutant, pm25 AS v FROM forecasts UNION ALL
  SELECT region_id, model_id, issued_at, target_ts, 'pm10' AS pollutant, pm10 AS v FROM forecasts UNION ALL
  SELECT region_id, model_id, issued_at, target_ts, 'so2' AS pollutant, so2 AS v FROM forecasts UNION ALL
  SELECT region_id, model_id, issued_at, target_ts, 'co' AS pollutant, co AS v FROM forecasts UNION ALL
  SELECT region_id, model_id, issued_at, target_ts, 'no2' AS pollutant, no2 AS v FROM forecasts UNION ALL
  SELECT region_id, model_id, issued_at, target_ts, 'o3' AS pollutant, o3 AS v FROM forecasts),
pairs AS (SELECT f.*, a.v AS actual, b.v AS base FROM ahead f JOIN known a ON a.region_id = f.region_id AND a.ts = f.target_ts AND a.pollutant = f.pollutant
  ASOF JOIN (SELECT * FROM known WHERE v IS NOT NULL) b ON b.region_id = f.region_id AND b.pollutant = f.pollutant AND f.issued_at >= b.ts
  WHERE f.issued_at < f.target_ts AND f.v IS NOT NULL AND NOT isnan(f.v) AND a.v IS NOT NULL),
cards AS (SELECT model_id, pollutant, CAST(date_trunc('month', target_ts + INTERVAL 7 HOUR) AS DATE) AS month, count(*) AS n,
  avg(abs(v - actual)) AS mae, avg(abs(base - actual)) AS baseline_mae FROM pairs GROUP BY 1, 2, 3)
SELECT c.model_id, m.algorithm, m.version, c.pollutant, c.month, c.n, c.mae, c.baseline_mae, CASE WHEN baseline_mae > 0 THEN 1 - mae / baseline_mae END AS skill
FROM cards c LEFT JOIN models m ON m.model_id = c.model_id
