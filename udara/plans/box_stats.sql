-- box_stats: reference result in DuckDB SQL over the stored tables as views.
WITH vals AS (SELECT 'pm25' AS pollutant, pm25 AS value FROM readings WHERE pm25 IS NOT NULL AND NOT isnan(pm25) UNION ALL SELECT 'pm10' AS pollutant, pm10 AS value FROM readings WHERE pm10 IS NOT NULL AND NOT isnan(pm10) UNION ALL SELECT 'so2' AS pollutant, so2 AS value FROM readings WHERE so2 IS NOT NULL AND NOT isnan(so2) UNION ALL SELECT 'co' AS pollutant, co AS value FROM readings WHERE co IS NOT NULL AND NOT isnan(co) UNION ALL SELECT 'no2' AS pollutant, no2 AS value FROM readings WHERE no2 IS NOT NULL AND NOT isnan(no2) UNION ALL SELECT 'o3' AS pollutant, o3 AS value FROM readings WHERE o3 IS NOT NULL AND NOT isnan(o3)),
q AS (SELECT pollutant, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM vals GROUP BY pollutant),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.pollutant, f.q1, f.median, f.q3, min(v.value) FILTER (WHERE v.value >= f.lf) AS lower_whisker,
  max(v.value) FILTER (WHERE v.value <= f.uf) AS upper_whisker, count(*) FILTER (WHERE v.value < f.lf OR v.value > f.uf) AS outliers
FROM f JOIN vals v ON v.pollutant = f.pollutant GROUP BY 1, 2, 3, 4
