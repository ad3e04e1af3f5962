-- calendar_features: reference result in DuckDB SQL over the stored tables as views.
WITH m AS (SELECT region_id, date_trunc('hour', ts) AS ts, avg((CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END)) AS pm25, avg((CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END)) AS pm10, avg((CASE WHEN isnan(so2) THEN NULL ELSE so2 END)) AS so2, avg((CASE WHEN isnan(co) THEN NULL ELSE co END)) AS co, avg((CASE WHEN isnan(no2) THEN NULL ELSE no2 END)) AS no2, avg((CASE WHEN isnan(o3) THEN NULL ELSE o3 END)) AS o3 FROM readings GROUP BY 1, 2),
span AS (SELECT region_id, min(ts) AS a, max(ts) AS b FROM m GROUP BY 1),
grid AS (SELECT region_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS ts FROM span),
res AS (SELECT g.region_id, g.ts, m.pm25, m.pm10, m.so2, m.co, m.no2, m.o3 FROM grid g LEFT JOIN m ON m.region_id = g.region_id AND m.ts = g.ts),
cal AS (SELECT region_id, ts, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS weekday, CAST(month(ts) AS INTEGER) AS month FROM res)
SELECT * FROM cal
