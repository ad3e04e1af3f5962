-- area_summary: reference result in DuckDB SQL over the stored tables as views.
WITH t AS (SELECT max(ts) AS t FROM readings),
cur AS (SELECT region_id, ts, pm25, pm10, so2, co, no2, o3, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, ts ORDER BY created_at DESC NULLS LAST, (CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END) DESC NULLS LAST, (CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END) DESC NULLS LAST, (CASE WHEN isnan(so2) THEN NULL ELSE so2 END) DESC NULLS LAST, (CASE WHEN isnan(co) THEN NULL ELSE co END) DESC NULLS LAST, (CASE WHEN isnan(no2) THEN NULL ELSE no2 END) DESC NULLS LAST, (CASE WHEN isnan(o3) THEN NULL ELSE o3 END) DESC NULLS LAST) AS rn FROM readings) WHERE rn = 1),
rd AS (SELECT c.region_id, c.ts, c.pm25, c.pm10, c.so2, c.co, c.no2, c.o3, false AS is_forecast FROM cur c, t WHERE c.ts >= t.t - INTERVAL 23 HOUR AND c.ts <= t.t),
rdl AS (SELECT * EXCLUDE k FROM (SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY ts DESC) AS k FROM rd) WHERE k <= 24),
fc AS (SELECT d.region_id, d.target_ts AS ts, d.pm25, d.pm10, d.so2, d.co, d.no2, d.o3, true AS is_forecast FROM (SELECT forecast_id, region_id, model_id, issued_at, target_ts, pm25, pm10, so2, co, no2, o3, status FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id, target_ts ORDER BY issued_at DESC NULLS LAST, model_id DESC, forecast_id DESC) AS rn
  FROM forecasts) WHERE rn = 1) d, t WHERE d.target_ts > t.t AND d.target_ts <= t.t + INTERVAL 24 HOUR),
fcl AS (SELECT * EXCLUDE k FROM (SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY ts) AS k FROM fc) WHERE k <= 24),
ser AS (SELECT * FROM rdl UNION ALL SELECT * FROM fcl),
num AS (SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY ts) - 1 AS e,
  sum(CASE WHEN is_forecast THEN 0 ELSE 1 END) OVER (PARTITION BY region_id) AS r,
  count(*) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS m,
  first_value(pm25) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f_pm25,
  first_value(pm10) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f_pm10,
  first_value(so2) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f_so2,
  first_value(co) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f_co,
  first_value(no2) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f_no2,
  first_value(o3) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS f_o3,
  sum(CASE WHEN (pm25 IS NOT NULL AND NOT isnan(pm25) AND pm25 >= 0) THEN pm25 END) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS raw_sum_pm25, count(CASE WHEN (pm25 IS NOT NULL AND NOT isnan(pm25) AND pm25 >= 0) THEN 1 END) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS raw_n_pm25,
  sum(CASE WHEN (pm10 IS NOT NULL AND NOT isnan(pm10) AND pm10 >= 0) THEN pm10 END) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS raw_sum_pm10, count(CASE WHEN (pm10 IS NOT NULL AND NOT isnan(pm10) AND pm10 >= 0) THEN 1 END) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS raw_n_pm10,
  sum(CASE WHEN (so2 IS NOT NULL AND NOT isnan(so2) AND so2 >= 0) THEN so2 END) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS raw_sum_so2, count(CASE WHEN (so2 IS NOT NULL AND NOT isnan(so2) AND so2 >= 0) THEN 1 END) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS raw_n_so2,
  sum(CASE WHEN (co IS NOT NULL AND NOT isnan(co) AND co >= 0) THEN co END) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS raw_sum_co, count(CASE WHEN (co IS NOT NULL AND NOT isnan(co) AND co >= 0) THEN 1 END) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS raw_n_co,
  sum(CASE WHEN (no2 IS NOT NULL AND NOT isnan(no2) AND no2 >= 0) THEN no2 END) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS raw_sum_no2, count(CASE WHEN (no2 IS NOT NULL AND NOT isnan(no2) AND no2 >= 0) THEN 1 END) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS raw_n_no2,
  sum(CASE WHEN (o3 IS NOT NULL AND NOT isnan(o3) AND o3 >= 0) THEN o3 END) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS raw_sum_o3, count(CASE WHEN (o3 IS NOT NULL AND NOT isnan(o3) AND o3 >= 0) THEN 1 END) OVER (PARTITION BY region_id ORDER BY ts ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS raw_n_o3
  FROM ser),
pad AS (SELECT *, CAST(e - r + 1 AS INTEGER) AS step,
  CASE WHEN 24 - m > 0 AND (f_pm25 IS NOT NULL AND NOT isnan(f_pm25) AND f_pm25 >= 0) THEN coalesce(raw_sum_pm25, 0) + (24 - m) * f_pm25 ELSE raw_sum_pm25 END AS sum_pm25, CASE WHEN 24 - m > 0 AND (f_pm25 IS NOT NULL AND NOT isnan(f_pm25) AND f_pm25 >= 0) THEN raw_n_pm25 + (24 - m) ELSE raw_n_pm25 END AS n_pm25,
  CASE WHEN 24 - m > 0 AND (f_pm10 IS NOT NULL AND NOT isnan(f_pm10) AND f_pm10 >= 0) THEN coalesce(raw_sum_pm10, 0) + (24 - m) * f_pm10 ELSE raw_sum_pm10 END AS sum_pm10, CASE WHEN 24 - m > 0 AND (f_pm10 IS NOT NULL AND NOT isnan(f_pm10) AND f_pm10 >= 0) THEN raw_n_pm10 + (24 - m) ELSE raw_n_pm10 END AS n_pm10,
  CASE WHEN 24 - m > 0 AND (f_so2 IS NOT NULL AND NOT isnan(f_so2) AND f_so2 >= 0) THEN coalesce(raw_sum_so2, 0) + (24 - m) * f_so2 ELSE raw_sum_so2 END AS sum_so2, CASE WHEN 24 - m > 0 AND (f_so2 IS NOT NULL AND NOT isnan(f_so2) AND f_so2 >= 0) THEN raw_n_so2 + (24 - m) ELSE raw_n_so2 END AS n_so2,
  CASE WHEN 24 - m > 0 AND (f_co IS NOT NULL AND NOT isnan(f_co) AND f_co >= 0) THEN coalesce(raw_sum_co, 0) + (24 - m) * f_co ELSE raw_sum_co END AS sum_co, CASE WHEN 24 - m > 0 AND (f_co IS NOT NULL AND NOT isnan(f_co) AND f_co >= 0) THEN raw_n_co + (24 - m) ELSE raw_n_co END AS n_co,
  CASE WHEN 24 - m > 0 AND (f_no2 IS NOT NULL AND NOT isnan(f_no2) AND f_no2 >= 0) THEN coalesce(raw_sum_no2, 0) + (24 - m) * f_no2 ELSE raw_sum_no2 END AS sum_no2, CASE WHEN 24 - m > 0 AND (f_no2 IS NOT NULL AND NOT isnan(f_no2) AND f_no2 >= 0) THEN raw_n_no2 + (24 - m) ELSE raw_n_no2 END AS n_no2,
  CASE WHEN 24 - m > 0 AND (f_o3 IS NOT NULL AND NOT isnan(f_o3) AND f_o3 >= 0) THEN coalesce(raw_sum_o3, 0) + (24 - m) * f_o3 ELSE raw_sum_o3 END AS sum_o3, CASE WHEN 24 - m > 0 AND (f_o3 IS NOT NULL AND NOT isnan(f_o3) AND f_o3 >= 0) THEN raw_n_o3 + (24 - m) ELSE raw_n_o3 END AS n_o3
  FROM num),
s AS (SELECT region_id, step, ts, is_forecast, pm25, pm10, so2, co, no2, o3,
  CASE WHEN n_pm25 >= 18 THEN CASE WHEN (sum_pm25 / n_pm25) IS NULL OR isnan((sum_pm25 / n_pm25)) OR (sum_pm25 / n_pm25) < 0 THEN 0
      WHEN (sum_pm25 / n_pm25) >= CAST(0.0 AS DOUBLE) AND (sum_pm25 / n_pm25) <= CAST(15.5 AS DOUBLE) THEN CAST(round_even(CAST(3.225806451612903 AS DOUBLE) * ((sum_pm25 / n_pm25) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_pm25 / n_pm25) >= CAST(15.6 AS DOUBLE) AND (sum_pm25 / n_pm25) <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(1.2311557788944725 AS DOUBLE) * ((sum_pm25 / n_pm25) - CAST(15.6 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_pm25 / n_pm25) >= CAST(55.5 AS DOUBLE) AND (sum_pm25 / n_pm25) <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(1.0432033719704952 AS DOUBLE) * ((sum_pm25 / n_pm25) - CAST(55.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_pm25 / n_pm25) >= CAST(150.5 AS DOUBLE) AND (sum_pm25 / n_pm25) <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(0.990990990990991 AS DOUBLE) * ((sum_pm25 / n_pm25) - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_pm25 / n_pm25) >= CAST(250.5 AS DOUBLE) AND (sum_pm25 / n_pm25) <= CAST(500.0 AS DOUBLE) THEN CAST(round_even(CAST(0.7975951903807615 AS DOUBLE) * ((sum_pm25 / n_pm25) - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER)
      ELSE 500 END ELSE 0 END AS s_pm25,
  CASE WHEN n_pm10 >= 18 THEN CASE WHEN (sum_pm10 / n_pm10) IS NULL OR isnan((sum_pm10 / n_pm10)) OR (sum_pm10 / n_pm10) < 0 THEN 0
      WHEN (sum_pm10 / n_pm10) >= CAST(0.0 AS DOUBLE) AND (sum_pm10 / n_pm10) <= CAST(50.0 AS DOUBLE) THEN CAST(round_even(CAST(1.0 AS DOUBLE) * ((sum_pm10 / n_pm10) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_pm10 / n_pm10) >= CAST(51.0 AS DOUBLE) AND (sum_pm10 / n_pm10) <= CAST(150.0 AS DOUBLE) THEN CAST(round_even(CAST(0.494949494949495 AS DOUBLE) * ((sum_pm10 / n_pm10) - CAST(51.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_pm10 / n_pm10) >= CAST(151.0 AS DOUBLE) AND (sum_pm10 / n_pm10) <= CAST(350.0 AS DOUBLE) THEN CAST(round_even(CAST(0.49748743718592964 AS DOUBLE) * ((sum_pm10 / n_pm10) - CAST(151.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_pm10 / n_pm10) >= CAST(351.0 AS DOUBLE) AND (sum_pm10 / n_pm10) <= CAST(420.0 AS DOUBLE) THEN CAST(round_even(CAST(1.434782608695652 AS DOUBLE) * ((sum_pm10 / n_pm10) - CAST(351.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_pm10 / n_pm10) >= CAST(421.0 AS DOUBLE) AND (sum_pm10 / n_pm10) <= CAST(500.0 AS DOUBLE) THEN CAST(round_even(CAST(2.518987341772152 AS DOUBLE) * ((sum_pm10 / n_pm10) - CAST(421.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER)
      ELSE 500 END ELSE 0 END AS s_pm10,
  CASE WHEN n_so2 >= 18 THEN CASE WHEN (sum_so2 / n_so2) IS NULL OR isnan((sum_so2 / n_so2)) OR (sum_so2 / n_so2) < 0 THEN 0
      WHEN (sum_so2 / n_so2) >= CAST(0.0 AS DOUBLE) AND (sum_so2 / n_so2) <= CAST(52.0 AS DOUBLE) THEN CAST(round_even(CAST(0.9615384615384616 AS DOUBLE) * ((sum_so2 / n_so2) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_so2 / n_so2) >= CAST(53.0 AS DOUBLE) AND (sum_so2 / n_so2) <= CAST(180.0 AS DOUBLE) THEN CAST(round_even(CAST(0.3858267716535433 AS DOUBLE) * ((sum_so2 / n_so2) - CAST(53.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_so2 / n_so2) >= CAST(181.0 AS DOUBLE) AND (sum_so2 / n_so2) <= CAST(400.0 AS DOUBLE) THEN CAST(round_even(CAST(0.4520547945205479 AS DOUBLE) * ((sum_so2 / n_so2) - CAST(181.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_so2 / n_so2) >= CAST(401.0 AS DOUBLE) AND (sum_so2 / n_so2) <= CAST(800.0 AS DOUBLE) THEN CAST(round_even(CAST(0.24812030075187969 AS DOUBLE) * ((sum_so2 / n_so2) - CAST(401.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_so2 / n_so2) >= CAST(801.0 AS DOUBLE) AND (sum_so2 / n_so2) <= CAST(1200.0 AS DOUBLE) THEN CAST(round_even(CAST(0.49874686716791977 AS DOUBLE) * ((sum_so2 / n_so2) - CAST(801.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER)
      ELSE 500 END ELSE 0 END AS s_so2,
  CASE WHEN n_co >= 18 THEN CASE WHEN (sum_co / n_co) IS NULL OR isnan((sum_co / n_co)) OR (sum_co / n_co) < 0 THEN 0
      WHEN (sum_co / n_co) >= CAST(0.0 AS DOUBLE) AND (sum_co / n_co) <= CAST(4000.0 AS DOUBLE) THEN CAST(round_even(CAST(0.0125 AS DOUBLE) * ((sum_co / n_co) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_co / n_co) >= CAST(4001.0 AS DOUBLE) AND (sum_co / n_co) <= CAST(8000.0 AS DOUBLE) THEN CAST(round_even(CAST(0.012253063265816454 AS DOUBLE) * ((sum_co / n_co) - CAST(4001.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_co / n_co) >= CAST(8001.0 AS DOUBLE) AND (sum_co / n_co) <= CAST(15000.0 AS DOUBLE) THEN CAST(round_even(CAST(0.014144877839691384 AS DOUBLE) * ((sum_co / n_co) - CAST(8001.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_co / n_co) >= CAST(15001.0 AS DOUBLE) AND (sum_co / n_co) <= CAST(30000.0 AS DOUBLE) THEN CAST(round_even(CAST(0.006600440029335289 AS DOUBLE) * ((sum_co / n_co) - CAST(15001.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_co / n_co) >= CAST(30001.0 AS DOUBLE) AND (sum_co / n_co) <= CAST(45000.0 AS DOUBLE) THEN CAST(round_even(CAST(0.013267551170078004 AS DOUBLE) * ((sum_co / n_co) - CAST(30001.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER)
      ELSE 500 END ELSE 0 END AS s_co,
  CASE WHEN n_no2 >= 18 THEN CASE WHEN (sum_no2 / n_no2) IS NULL OR isnan((sum_no2 / n_no2)) OR (sum_no2 / n_no2) < 0 THEN 0
      WHEN (sum_no2 / n_no2) >= CAST(0.0 AS DOUBLE) AND (sum_no2 / n_no2) <= CAST(80.0 AS DOUBLE) THEN CAST(round_even(CAST(0.625 AS DOUBLE) * ((sum_no2 / n_no2) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_no2 / n_no2) >= CAST(81.0 AS DOUBLE) AND (sum_no2 / n_no2) <= CAST(200.0 AS DOUBLE) THEN CAST(round_even(CAST(0.4117647058823529 AS DOUBLE) * ((sum_no2 / n_no2) - CAST(81.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_no2 / n_no2) >= CAST(201.0 AS DOUBLE) AND (sum_no2 / n_no2) <= CAST(1130.0 AS DOUBLE) THEN CAST(round_even(CAST(0.10656620021528525 AS DOUBLE) * ((sum_no2 / n_no2) - CAST(201.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_no2 / n_no2) >= CAST(1131.0 AS DOUBLE) AND (sum_no2 / n_no2) <= CAST(2260.0 AS DOUBLE) THEN CAST(round_even(CAST(0.08768821966341896 AS DOUBLE) * ((sum_no2 / n_no2) - CAST(1131.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_no2 / n_no2) >= CAST(2261.0 AS DOUBLE) AND (sum_no2 / n_no2) <= CAST(3000.0 AS DOUBLE) THEN CAST(round_even(CAST(0.2692828146143437 AS DOUBLE) * ((sum_no2 / n_no2) - CAST(2261.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER)
      ELSE 500 END ELSE 0 END AS s_no2,
  CASE WHEN n_o3 >= 18 THEN CASE WHEN (sum_o3 / n_o3) IS NULL OR isnan((sum_o3 / n_o3)) OR (sum_o3 / n_o3) < 0 THEN 0
      WHEN (sum_o3 / n_o3) >= CAST(0.0 AS DOUBLE) AND (sum_o3 / n_o3) <= CAST(120.0 AS DOUBLE) THEN CAST(round_even(CAST(0.4166666666666667 AS DOUBLE) * ((sum_o3 / n_o3) - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_o3 / n_o3) >= CAST(121.0 AS DOUBLE) AND (sum_o3 / n_o3) <= CAST(235.0 AS DOUBLE) THEN CAST(round_even(CAST(0.4298245614035088 AS DOUBLE) * ((sum_o3 / n_o3) - CAST(121.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_o3 / n_o3) >= CAST(236.0 AS DOUBLE) AND (sum_o3 / n_o3) <= CAST(400.0 AS DOUBLE) THEN CAST(round_even(CAST(0.6036585365853658 AS DOUBLE) * ((sum_o3 / n_o3) - CAST(236.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_o3 / n_o3) >= CAST(401.0 AS DOUBLE) AND (sum_o3 / n_o3) <= CAST(800.0 AS DOUBLE) THEN CAST(round_even(CAST(0.24812030075187969 AS DOUBLE) * ((sum_o3 / n_o3) - CAST(401.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER)
      WHEN (sum_o3 / n_o3) >= CAST(801.0 AS DOUBLE) AND (sum_o3 / n_o3) <= CAST(1000.0 AS DOUBLE) THEN CAST(round_even(CAST(1.0 AS DOUBLE) * ((sum_o3 / n_o3) - CAST(801.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER)
      ELSE 500 END ELSE 0 END AS s_o3
  FROM pad WHERE e - r + 1 >= 0),
g AS (SELECT *, greatest(s_pm25, s_pm10, s_so2, s_co, s_no2, s_o3) AS score FROM s),
tl AS (SELECT region_id, step, ts, is_forecast, score, CASE WHEN score = 0 THEN 'Data Tidak Valid (<75%)' WHEN score <= 50 THEN 'Baik' WHEN score <= 100 THEN 'Sedang' WHEN score <= 200 THEN 'Tidak Sehat' WHEN score <= 300 THEN 'Sangat Tidak Sehat' ELSE 'Berbahaya' END AS category, CASE WHEN score = 0 THEN '-' WHEN s_pm25 = score THEN 'PM25' WHEN s_pm10 = score THEN 'PM10' WHEN s_co = score THEN 'CO' WHEN s_no2 = score THEN 'NO2' WHEN s_o3 = score THEN 'O3' WHEN s_so2 = score THEN 'SO2' END AS dominant, pm25, pm10, so2, co, no2, o3 FROM g)
, v AS (SELECT * FROM tl WHERE score > 0),
a AS (SELECT step, CAST(round(avg(score)) AS INTEGER) AS mean_score, arg_max(region_id, CAST(score AS BIGINT) * 1000000000 - region_id) AS worst_region_id, max(score) AS worst_score,
  arg_min(region_id, CAST(score AS BIGINT) * 1000000000 + region_id) AS cleanest_region_id, min(score) AS cleanest_score, count(*) AS regions FROM v GROUP BY step)
SELECT step, mean_score, CASE WHEN mean_score <= 50 THEN 'Baik' WHEN mean_score <= 100 THEN 'Sedang' WHEN mean_score <= 200 THEN 'Tidak Sehat' WHEN mean_score <= 300 THEN 'Sangat Tidak Sehat' ELSE 'Berbahaya' END AS category,
  worst_region_id, worst_score, cleanest_region_id, cleanest_score, regions FROM a
