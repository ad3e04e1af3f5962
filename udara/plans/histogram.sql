-- histogram: reference result in DuckDB SQL over the stored tables as views.
WITH vals AS (SELECT 'pm25' AS pollutant, pm25 AS value FROM readings WHERE pm25 IS NOT NULL AND NOT isnan(pm25) UNION ALL SELECT 'pm10' AS pollutant, pm10 AS value FROM readings WHERE pm10 IS NOT NULL AND NOT isnan(pm10) UNION ALL SELECT 'so2' AS pollutant, so2 AS value FROM readings WHERE so2 IS NOT NULL AND NOT isnan(so2) UNION ALL SELECT 'co' AS pollutant, co AS value FROM readings WHERE co IS NOT NULL AND NOT isnan(co) UNION ALL SELECT 'no2' AS pollutant, no2 AS value FROM readings WHERE no2 IS NOT NULL AND NOT isnan(no2) UNION ALL SELECT 'o3' AS pollutant, o3 AS value FROM readings WHERE o3 IS NOT NULL AND NOT isnan(o3)),
b AS (SELECT pollutant, min(value) AS lo, max(value) AS hi FROM vals GROUP BY pollutant),
c AS (SELECT v.pollutant, CASE WHEN b.hi = b.lo THEN 0 ELSE least(CAST(floor((v.value - b.lo) / ((b.hi - b.lo) / 50)) AS INTEGER), 49) END AS bin, count(*) AS n
  FROM vals v JOIN b ON b.pollutant = v.pollutant GROUP BY 1, 2),
g AS (SELECT b.pollutant, CAST(i AS INTEGER) AS bin, b.lo, b.hi FROM b, range(50) t(i) WHERE b.hi > b.lo OR i = 0)
SELECT g.pollutant, g.bin, CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + g.bin * ((g.hi - g.lo) / 50) END AS lower,
  CASE WHEN g.hi = g.lo THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 50) END AS upper, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON c.pollutant = g.pollutant AND c.bin = g.bin
