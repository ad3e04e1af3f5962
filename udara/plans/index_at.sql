-- index_at: reference result in DuckDB SQL over the stored tables as views.
WITH a AS (SELECT date_trunc('hour', max(ts)) AS h FROM readings),
w AS (SELECT r.* FROM readings r, a WHERE r.ts >= a.h - INTERVAL 23 HOUR AND r.ts <= a.h),
agg AS (SELECT region_id, max(ts) AS reading_ts,
  sum(CASE WHEN (pm25 IS NOT NULL AND NOT isnan(pm25) AND pm25 >= 0) THEN pm25 END) AS sum_pm25, count(CASE WHEN (pm25 IS NOT NULL AND NOT isnan(pm25) AND pm25 >= 0) THEN 1 END) AS n_pm25,
  sum(CASE WHEN (pm10 IS NOT NULL AND NOT isnan(pm10) AND pm10 >= 0) THEN pm10 END) AS sum_pm10, count(CASE WHEN (pm10 IS NOT NULL AND NOT isnan(pm10) AND pm10 >= 0) THEN 1 END) AS n_pm10,
  sum(CASE WHEN (so2 IS NOT NULL AND NOT isnan(so2) AND so2 >= 0) THEN so2 END) AS sum_so2, count(CASE WHEN (so2 IS NOT NULL AND NOT isnan(so2) AND so2 >= 0) THEN 1 END) AS n_so2,
  sum(CASE WHEN (co IS NOT NULL AND NOT isnan(co) AND co >= 0) THEN co END) AS sum_co, count(CASE WHEN (co IS NOT NULL AND NOT isnan(co) AND co >= 0) THEN 1 END) AS n_co,
  sum(CASE WHEN (no2 IS NOT NULL AND NOT isnan(no2) AND no2 >= 0) THEN no2 END) AS sum_no2, count(CASE WHEN (no2 IS NOT NULL AND NOT isnan(no2) AND no2 >= 0) THEN 1 END) AS n_no2,
  sum(CASE WHEN (o3 IS NOT NULL AND NOT isnan(o3) AND o3 >= 0) THEN o3 END) AS sum_o3, count(CASE WHEN (o3 IS NOT NULL AND NOT isnan(o3) AND o3 >= 0) THEN 1 END) AS n_o3
  FROM w GROUP BY region_id),
s AS (SELECT region_id, reading_ts,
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
  FROM agg),
g AS (SELECT *, greatest(s_pm25, s_pm10, s_so2, s_co, s_no2, s_o3) AS score FROM s),
idx AS (SELECT region_id, (SELECT h FROM a) AS ts, reading_ts, score, CASE WHEN score = 0 THEN 'Data Tidak Valid (<75%)' WHEN score <= 50 THEN 'Baik' WHEN score <= 100 THEN 'Sedang' WHEN score <= 200 THEN 'Tidak Sehat' WHEN score <= 300 THEN 'Sangat Tidak Sehat' ELSE 'Berbahaya' END AS category, CASE WHEN score = 0 THEN '-' WHEN s_pm25 = score THEN 'PM25' WHEN s_pm10 = score THEN 'PM10' WHEN s_so2 = score THEN 'SO2' WHEN s_co = score THEN 'CO' WHEN s_no2 = score THEN 'NO2' WHEN s_o3 = score THEN 'O3' END AS dominant,
  nullif(s_pm25, 0) AS s_pm25, nullif(s_pm10, 0) AS s_pm10, nullif(s_so2, 0) AS s_so2, nullif(s_co, 0) AS s_co, nullif(s_no2, 0) AS s_no2, nullif(s_o3, 0) AS s_o3 FROM g)
SELECT * FROM idx
