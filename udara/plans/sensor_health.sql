-- sensor_health: reference result in DuckDB SQL over the stored tables as views.
WITH cur AS (SELECT region_id, ts, pm25, pm10, so2, co, no2, o3, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, ts ORDER BY created_at DESC NULLS LAST, (CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END) DESC NULLS LAST, (CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) DESC NULLS LAST, (CASE WHEN isnan(so2) THEN NULL ELSE so2 END) DESC NULLS LAST, (CASE WHEN isnan(co) THEN NULL ELSE co END) DESC NULLS LAST, (CASE WHEN isnan(no2) THEN NULL ELSE no2 END) DESC NULLS LAST, (CASE WHEN isnan(o3) THEN NULL ELSE o3 END) DESC NULLS LAST) AS rn FROM readings) WHERE rn = 1),
lng AS (SELECT region_id, ts, 'pm25' AS pollutant, pm25 AS v FROM cur UNION ALL SELECT region_id, ts, 'pm10' AS pollutant, pm10 AS v FROM cur UNION ALL SELECT region_id, ts, 'so2' AS pollutant, so2 AS v FROM cur UNION ALL SELECT region_id, ts, 'co' AS pollutant, co AS v FROM cur UNION ALL SELECT region_id, ts, 'no2' AS pollutant, no2 AS v FROM cur UNION ALL SELECT region_id, ts, 'o3' AS pollutant, o3 AS v FROM cur),
q AS (SELECT region_id, pollutant, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM lng WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY 1, 2),
lim AS (SELECT region_id, pollutant, q3 + 3 * (q3 - q1) AS lim FROM q),
o AS (SELECT l.region_id, l.pollutant, l.ts, coalesce(l.v IS NOT NULL AND NOT isnan(l.v) AND l.v > m.lim, false) AS outl FROM lng l JOIN lim m ON m.region_id = l.region_id AND m.pollutant = l.pollutant),
st AS (SELECT *, CASE WHEN outl AND NOT coalesce(lag(outl) OVER (PARTITION BY region_id, pollutant ORDER BY ts), false) THEN 1 ELSE 0 END AS s FROM o),
ep AS (SELECT *, sum(s) OVER (PARTITION BY region_id, pollutant ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ep FROM st),
ln AS (SELECT region_id, pollutant, ep, count(*) AS len FROM ep WHERE outl GROUP BY 1, 2, 3),
fr AS (SELECT *, CASE WHEN v IS NOT NULL AND NOT isnan(v) AND v = lag(v) OVER w THEN 0 ELSE 1 END AS st FROM lng WINDOW w AS (PARTITION BY region_id, pollutant ORDER BY ts)),
frn AS (SELECT *, sum(st) OVER (PARTITION BY region_id, pollutant ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM fr),
frl AS (SELECT *, count(v) OVER (PARTITION BY region_id, pollutant, run) AS len FROM frn),
frozen AS (SELECT region_id, pollutant, CAST(ts + INTERVAL 7 HOUR AS DATE) AS local_date, count(*) AS readings,
  count(DISTINCT CASE WHEN v IS NOT NULL AND NOT isnan(v) AND v >= 0 THEN date_trunc('hour', ts) END) AS valid_hours,
  count(*) FILTER (WHERE v IS NOT NULL AND len >= 4) AS frozen_rows FROM frl GROUP BY 1, 2, 3),
spikes AS (SELECT region_id, pollutant, CAST(first_ts + INTERVAL 7 HOUR AS DATE) AS local_date, count(*) AS short_spikes
  FROM (SELECT region_id, pollutant, ep, min(ts) AS first_ts, count(*) AS len FROM ep WHERE outl GROUP BY 1, 2, 3) WHERE len <= 2 GROUP BY 1, 2, 3),
days AS (SELECT region_id, pollutant, CAST(unnest(generate_series(min(local_date), max(local_date), INTERVAL 1 DAY)) AS DATE) AS local_date FROM frozen GROUP BY 1, 2),
counts AS (SELECT d.region_id, d.local_date, d.pollutant, coalesce(f.readings, 0) AS readings, coalesce(f.valid_hours, 0) AS valid_hours,
  coalesce(f.frozen_rows, 0) AS frozen_rows, coalesce(s.short_spikes, 0) AS short_spikes
  FROM days d LEFT JOIN frozen f USING (region_id, pollutant, local_date) LEFT JOIN spikes s USING (region_id, pollutant, local_date))
SELECT *, valid_hours < 18 OR frozen_rows > 0 OR short_spikes > 0 AS suspect FROM counts
