-- hourly_trend: reference result in DuckDB SQL over the stored tables as views.
WITH t AS (SELECT max(ts) AS t FROM index_history),
h AS (SELECT h.* FROM index_history h, t WHERE h.region_id IS NOT NULL AND h.ts >= t.t - INTERVAL 24 HOUR AND h.ts <= t.t),
b AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY region_id, ts ORDER BY index_id DESC) AS rn FROM h) WHERE rn = 1),
trend AS (SELECT region_id, ts, strftime(ts + INTERVAL 7 HOUR, '%H:00') AS label, score, category FROM b)
SELECT * FROM trend
