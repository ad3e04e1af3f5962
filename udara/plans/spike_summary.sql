-- spike_summary: reference result in DuckDB SQL over the stored tables as views.
WITH cur AS (SELECT region_id, ts, pm25, pm10, so2, co, no2, o3, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, ts ORDER BY created_at DESC NULLS LAST, (CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END) DESC NULLS LAST, (CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) DESC NULLS LAST, (CASE WHEN isnan(so2) THEN NULL ELSE so2 END) DESC NULLS LAST, (CASE WHEN isnan(co) THEN NULL ELSE co END) DESC NULLS LAST, (CASE WHEN isnan(no2) THEN NULL ELSE no2 END) DESC NULLS LAST, (CASE WHEN isnan(o3) THEN NULL ELSE o3 END) DESC NULLS LAST) AS rn FROM readings) WHERE rn = 1),
lng AS (SELECT region_id, ts, 'pm25' AS pollutant, pm25 AS v FROM cur UNION ALL SELECT region_id, ts, 'pm10' AS pollutant, pm10 AS v FROM cur UNION ALL SELECT region_id, ts, 'so2' AS pollutant, so2 AS v FROM cur UNION ALL SELECT region_id, ts, 'co' AS pollutant, co AS v FROM cur UNION ALL SELECT region_id, ts, 'no2' AS pollutant, no2 AS v FROM cur UNION ALL SELECT region_id, ts, 'o3' AS pollutant, o3 AS v FROM cur),
q AS (SELECT region_id, pollutant, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM lng WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY 1, 2),
lim AS (SELECT region_id, pollutant, q3 + 3 * (q3 - q1) AS lim FROM q),
o AS (SELECT l.region_id, l.pollutant, l.ts, coalesce(l.v IS NOT NULL AND NOT isnan(l.v) AND l.v > m.lim, false) AS outl FROM lng l JOIN lim m ON m.region_id = l.region_id AND m.pollutant = l.pollutant),
st AS (SELECT *, CASE WHEN outl AND NOT coalesce(lag(outl) OVER (PARTITION BY region_id, pollutant ORDER BY ts), false) THEN 1 ELSE 0 END AS s FROM o),
ep AS (SELECT *, sum(s) OVER (PARTITION BY region_id, pollutant ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ep FROM st),
ln AS (SELECT region_id, pollutant, ep, count(*) AS len FROM ep WHERE outl GROUP BY 1, 2, 3),
episodes AS (SELECT m.region_id, m.pollutant, m.lim AS "limit", count(ln.len) FILTER (WHERE ln.len <= 2) AS short, count(ln.len) FILTER (WHERE ln.len >= 3) AS long
  FROM lim m LEFT JOIN ln ON ln.region_id = m.region_id AND ln.pollutant = m.pollutant GROUP BY 1, 2, 3)
SELECT pollutant, CAST(sum(short) AS BIGINT) AS short, CAST(sum(long) AS BIGINT) AS long,
  CASE WHEN sum(short) + sum(long) > 0 THEN round_even(100.0 * sum(short) / (sum(short) + sum(long)), 1) END AS short_share FROM episodes GROUP BY 1
