-- expanding_folds: reference result in DuckDB SQL over the stored tables as views.
WITH m AS (SELECT region_id, date_trunc('hour', ts) AS ts, avg((CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END)) AS pm25, avg((CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END)) AS pm10, avg((CASE WHEN isnan(so2) THEN NULL ELSE so2 END)) AS so2, avg((CASE WHEN isnan(co) THEN NULL ELSE co END)) AS co, avg((CASE WHEN isnan(no2) THEN NULL ELSE no2 END)) AS no2, avg((CASE WHEN isnan(o3) THEN NULL ELSE o3 END)) AS o3 FROM readings GROUP BY 1, 2),
span AS (SELECT region_id, min(ts) AS a, max(ts) AS b FROM m GROUP BY 1),
grid AS (SELECT region_id, unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS ts FROM span),
res AS (SELECT g.region_id, g.ts, m.pm25, m.pm10, m.so2, m.co, m.no2, m.o3 FROM grid g LEFT JOIN m ON m.region_id = g.region_id AND m.ts = g.ts),
fe_m AS (SELECT region_id, ts, CASE WHEN pm25 > 0 THEN pm25 END AS pm25, CASE WHEN pm10 > 0 THEN pm10 END AS pm10, CASE WHEN so2 > 0 THEN so2 END AS so2, CASE WHEN co > 0 THEN co END AS co, CASE WHEN no2 > 0 THEN no2 END AS no2, CASE WHEN o3 > 0 THEN o3 END AS o3, row_number() OVER (PARTITION BY region_id ORDER BY ts) AS pos FROM res),
fe_n AS (SELECT *, last_value(pm25 IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_pm25,
  last_value(CASE WHEN pm25 IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_pm25,
  first_value(pm25 IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_pm25,
  first_value(CASE WHEN pm25 IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np_pm25,
  last_value(pm10 IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_pm10,
  last_value(CASE WHEN pm10 IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_pm10,
  first_value(pm10 IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_pm10,
  first_value(CASE WHEN pm10 IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np_pm10,
  last_value(so2 IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_so2,
  last_value(CASE WHEN so2 IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_so2,
  first_value(so2 IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_so2,
  first_value(CASE WHEN so2 IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np_so2,
  last_value(co IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_co,
  last_value(CASE WHEN co IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_co,
  first_value(co IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_co,
  first_value(CASE WHEN co IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np_co,
  last_value(no2 IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_no2,
  last_value(CASE WHEN no2 IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_no2,
  first_value(no2 IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_no2,
  first_value(CASE WHEN no2 IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np_no2,
  last_value(o3 IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_o3,
  last_value(CASE WHEN o3 IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_o3,
  first_value(o3 IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_o3,
  first_value(CASE WHEN o3 IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np_o3
  FROM fe_m),
fe AS (SELECT region_id, ts, CASE WHEN pm25 IS NOT NULL THEN pm25 WHEN pv_pm25 IS NOT NULL AND nv_pm25 IS NOT NULL THEN pv_pm25 + (pos - pp_pm25) * (nv_pm25 - pv_pm25) / (np_pm25 - pp_pm25) WHEN pv_pm25 IS NOT NULL THEN pv_pm25 WHEN nv_pm25 IS NOT NULL THEN nv_pm25 END AS pm25, CASE WHEN pm10 IS NOT NULL THEN pm10 WHEN pv_pm10 IS NOT NULL AND nv_pm10 IS NOT NULL THEN pv_pm10 + (pos - pp_pm10) * (nv_pm10 - pv_pm10) / (np_pm10 - pp_pm10) WHEN pv_pm10 IS NOT NULL THEN pv_pm10 WHEN nv_pm10 IS NOT NULL THEN nv_pm10 END AS pm10, CASE WHEN so2 IS NOT NULL THEN so2 WHEN pv_so2 IS NOT NULL AND nv_so2 IS NOT NULL THEN pv_so2 + (pos - pp_so2) * (nv_so2 - pv_so2) / (np_so2 - pp_so2) WHEN pv_so2 IS NOT NULL THEN pv_so2 WHEN nv_so2 IS NOT NULL THEN nv_so2 END AS so2, CASE WHEN co IS NOT NULL THEN co WHEN pv_co IS NOT NULL AND nv_co IS NOT NULL THEN pv_co + (pos - pp_co) * (nv_co - pv_co) / (np_co - pp_co) WHEN pv_co IS NOT NULL THEN pv_co WHEN nv_co IS NOT NULL THEN nv_co END AS co, CASE WHEN no2 IS NOT NULL THEN no2 WHEN pv_no2 IS NOT NULL AND nv_no2 IS NOT NULL THEN pv_no2 + (pos - pp_no2) * (nv_no2 - pv_no2) / (np_no2 - pp_no2) WHEN pv_no2 IS NOT NULL THEN pv_no2 WHEN nv_no2 IS NOT NULL THEN nv_no2 END AS no2, CASE WHEN o3 IS NOT NULL THEN o3 WHEN pv_o3 IS NOT NULL AND nv_o3 IS NOT NULL THEN pv_o3 + (pos - pp_o3) * (nv_o3 - pv_o3) / (np_o3 - pp_o3) WHEN pv_o3 IS NOT NULL THEN pv_o3 WHEN nv_o3 IS NOT NULL THEN nv_o3 END AS o3 FROM fe_n),
caps AS (SELECT quantile_cont(pm25, 0.999) AS c_pm25, quantile_cont(pm10, 0.999) AS c_pm10, quantile_cont(so2, 0.999) AS c_so2, quantile_cont(co, 0.999) AS c_co, quantile_cont(no2, 0.999) AS c_no2, quantile_cont(o3, 0.999) AS c_o3 FROM fe),
win AS (SELECT region_id, ts, CASE WHEN pm25 > c_pm25 THEN c_pm25 ELSE pm25 END AS pm25, CASE WHEN pm10 > c_pm10 THEN c_pm10 ELSE pm10 END AS pm10, CASE WHEN so2 > c_so2 THEN c_so2 ELSE so2 END AS so2, CASE WHEN co > c_co THEN c_co ELSE co END AS co, CASE WHEN no2 > c_no2 THEN c_no2 ELSE no2 END AS no2, CASE WHEN o3 > c_o3 THEN c_o3 ELSE o3 END AS o3 FROM fe, caps),
sp AS (SELECT *, row_number() OVER (ORDER BY region_id, ts) - 1 AS position, count(*) OVER () AS n FROM win),
split AS (SELECT *, n - CAST(ceil(0.2 * n) AS BIGINT) AS n_train, CASE WHEN position >= n - CAST(ceil(0.2 * n) AS BIGINT) THEN 'test' ELSE 'train' END AS split FROM sp),
f AS (SELECT *, CAST(floor(n_train / 4) AS BIGINT) AS b FROM split WHERE split = 'train')
SELECT 1 AS fold, region_id, ts, CASE WHEN position < n_train - 3 * b THEN 'train' ELSE 'validate' END AS role FROM f WHERE position < n_train - 3 * b + b
UNION ALL
SELECT 2 AS fold, region_id, ts, CASE WHEN position < n_train - 2 * b THEN 'train' ELSE 'validate' END AS role FROM f WHERE position < n_train - 2 * b + b
UNION ALL
SELECT 3 AS fold, region_id, ts, CASE WHEN position < n_train - 1 * b THEN 'train' ELSE 'validate' END AS role FROM f WHERE position < n_train - 1 * b + b
