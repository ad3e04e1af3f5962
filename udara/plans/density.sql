-- density: reference result in DuckDB SQL over the stored tables as views.
WITH vals AS (SELECT 'pm25' AS pollutant, pm25 AS value FROM readings WHERE pm25 IS NOT NULL AND NOT isnan(pm25) UNION ALL SELECT 'pm10' AS pollutant, pm10 AS value FROM readings WHERE pm10 IS NOT NULL AND NOT isnan(pm10) UNION ALL SELECT 'so2' AS pollutant, so2 AS value FROM readings WHERE so2 IS NOT NULL AND NOT isnan(so2) UNION ALL SELECT 'co' AS pollutant, co AS value FROM readings WHERE co IS NOT NULL AND NOT isnan(co) UNION ALL SELECT 'no2' AS pollutant, no2 AS value FROM readings WHERE no2 IS NOT NULL AND NOT isnan(no2) UNION ALL SELECT 'o3' AS pollutant, o3 AS value FROM readings WHERE o3 IS NOT NULL AND NOT isnan(o3)),
b AS (SELECT pollutant, count(*) AS n, min(value) AS lo, max(value) AS hi, stddev_samp(value) AS sd FROM vals GROUP BY pollutant),
h AS (SELECT *, sd * pow(CAST(n AS DOUBLE), -0.2) AS bw, (hi - lo) / 199 AS step FROM b),
g AS (SELECT h.*, CAST(k AS INTEGER) AS k, lo + k * step AS x FROM h, range(200) t(k)),
s AS (SELECT g.pollutant, g.k, sum(exp(-0.5 * ((g.x - v.value) / g.bw) * ((g.x - v.value) / g.bw))) AS s
  FROM g JOIN vals v ON v.pollutant = g.pollutant WHERE g.n >= 2 AND g.sd > 0 GROUP BY 1, 2)
SELECT g.pollutant, g.k, g.x, CASE WHEN g.n >= 2 AND g.sd > 0 THEN coalesce(s.s, 0) / sqrt(2 * pi()) / (g.n * g.bw) END AS density
FROM g LEFT JOIN s ON s.pollutant = g.pollutant AND s.k = g.k
