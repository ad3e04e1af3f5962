-- daily_trend: reference result in DuckDB SQL over the stored tables as views.
WITH t AS (SELECT max(ts) AS t FROM index_history),
h AS (SELECT h.* FROM index_history h, t WHERE h.region_id IS NOT NULL AND h.ts >= t.t - INTERVAL 7 DAY AND h.ts <= t.t),
b AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY region_id, ts ORDER BY index_id DESC) AS rn FROM h) WHERE rn = 1)
SELECT region_id, CAST(ts + INTERVAL 7 HOUR AS DATE) AS local_date, strftime(CAST(ts + INTERVAL 7 HOUR AS DATE), '%d %b') AS label,
  CAST(round_even(avg(score), 0) AS INTEGER) AS avg_score, count(*) AS hours FROM b GROUP BY 1, 2, 3
