-- sub_index: reference result in DuckDB SQL over the stored tables as views.
SELECT region_id, ts,
  CASE WHEN pm25 IS NULL OR isnan(pm25) OR pm25 < 0 THEN 0
      WHEN pm25 >= CAST(0.0 AS DOUBLE) AND pm25 <= CAST(15.5 AS DOUBLE) THEN CAST(round_even(CAST(3.225806451612903 AS DOUBLE) * (pm25 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER)
      WHEN pm25 >= CAST(15.6 AS DOUBLE) AND pm25 <= CAST(55.4 AS DOUBLE) THEN CAST(round_even(CAST(1.2311557788944725 AS DOUBLE) * (pm25 - CAST(15.6 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER)
      WHEN pm25 >= CAST(55.5 AS DOUBLE) AND pm25 <= CAST(150.4 AS DOUBLE) THEN CAST(round_even(CAST(1.0432033719704952 AS DOUBLE) * (pm25 - CAST(55.5 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER)
      WHEN pm25 >= CAST(150.5 AS DOUBLE) AND pm25 <= CAST(250.4 AS DOUBLE) THEN CAST(round_even(CAST(0.990990990990991 AS DOUBLE) * (pm25 - CAST(150.5 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER)
      WHEN pm25 >= CAST(250.5 AS DOUBLE) AND pm25 <= CAST(500.0 AS DOUBLE) THEN CAST(round_even(CAST(0.7975951903807615 AS DOUBLE) * (pm25 - CAST(250.5 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER)
      ELSE 500 END AS s_pm25,
  CASE WHEN pm10 IS NULL OR isnan(pm10) OR pm10 < 0 THEN 0
      WHEN pm10 >= CAST(0.0 AS DOUBLE) AND pm10 <= CAST(50.0 AS DOUBLE) THEN CAST(round_even(CAST(1.0 AS DOUBLE) * (pm10 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER)
      WHEN pm10 >= CAST(51.0 AS DOUBLE) AND pm10 <= CAST(150.0 AS DOUBLE) THEN CAST(round_even(CAST(0.494949494949495 AS DOUBLE) * (pm10 - CAST(51.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER)
      WHEN pm10 >= CAST(151.0 AS DOUBLE) AND pm10 <= CAST(350.0 AS DOUBLE) THEN CAST(round_even(CAST(0.49748743718592964 AS DOUBLE) * (pm10 - CAST(151.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER)
      WHEN pm10 >= CAST(351.0 AS DOUBLE) AND pm10 <= CAST(420.0 AS DOUBLE) THEN CAST(round_even(CAST(1.434782608695652 AS DOUBLE) * (pm10 - CAST(351.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER)
      WHEN pm10 >= CAST(421.0 AS DOUBLE) AND pm10 <= CAST(500.0 AS DOUBLE) THEN CAST(round_even(CAST(2.518987341772152 AS DOUBLE) * (pm10 - CAST(421.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER)
      ELSE 500 END AS s_pm10,
  CASE WHEN so2 IS NULL OR isnan(so2) OR so2 < 0 THEN 0
      WHEN so2 >= CAST(0.0 AS DOUBLE) AND so2 <= CAST(52.0 AS DOUBLE) THEN CAST(round_even(CAST(0.9615384615384616 AS DOUBLE) * (so2 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER)
      WHEN so2 >= CAST(53.0 AS DOUBLE) AND so2 <= CAST(180.0 AS DOUBLE) THEN CAST(round_even(CAST(0.3858267716535433 AS DOUBLE) * (so2 - CAST(53.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER)
      WHEN so2 >= CAST(181.0 AS DOUBLE) AND so2 <= CAST(400.0 AS DOUBLE) THEN CAST(round_even(CAST(0.4520547945205479 AS DOUBLE) * (so2 - CAST(181.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER)
      WHEN so2 >= CAST(401.0 AS DOUBLE) AND so2 <= CAST(800.0 AS DOUBLE) THEN CAST(round_even(CAST(0.24812030075187969 AS DOUBLE) * (so2 - CAST(401.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER)
      WHEN so2 >= CAST(801.0 AS DOUBLE) AND so2 <= CAST(1200.0 AS DOUBLE) THEN CAST(round_even(CAST(0.49874686716791977 AS DOUBLE) * (so2 - CAST(801.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER)
      ELSE 500 END AS s_so2,
  CASE WHEN co IS NULL OR isnan(co) OR co < 0 THEN 0
      WHEN co >= CAST(0.0 AS DOUBLE) AND co <= CAST(4000.0 AS DOUBLE) THEN CAST(round_even(CAST(0.0125 AS DOUBLE) * (co - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER)
      WHEN co >= CAST(4001.0 AS DOUBLE) AND co <= CAST(8000.0 AS DOUBLE) THEN CAST(round_even(CAST(0.012253063265816454 AS DOUBLE) * (co - CAST(4001.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER)
      WHEN co >= CAST(8001.0 AS DOUBLE) AND co <= CAST(15000.0 AS DOUBLE) THEN CAST(round_even(CAST(0.014144877839691384 AS DOUBLE) * (co - CAST(8001.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER)
      WHEN co >= CAST(15001.0 AS DOUBLE) AND co <= CAST(30000.0 AS DOUBLE) THEN CAST(round_even(CAST(0.006600440029335289 AS DOUBLE) * (co - CAST(15001.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER)
      WHEN co >= CAST(30001.0 AS DOUBLE) AND co <= CAST(45000.0 AS DOUBLE) THEN CAST(round_even(CAST(0.013267551170078004 AS DOUBLE) * (co - CAST(30001.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER)
      ELSE 500 END AS s_co,
  CASE WHEN no2 IS NULL OR isnan(no2) OR no2 < 0 THEN 0
      WHEN no2 >= CAST(0.0 AS DOUBLE) AND no2 <= CAST(80.0 AS DOUBLE) THEN CAST(round_even(CAST(0.625 AS DOUBLE) * (no2 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER)
      WHEN no2 >= CAST(81.0 AS DOUBLE) AND no2 <= CAST(200.0 AS DOUBLE) THEN CAST(round_even(CAST(0.4117647058823529 AS DOUBLE) * (no2 - CAST(81.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER)
      WHEN no2 >= CAST(201.0 AS DOUBLE) AND no2 <= CAST(1130.0 AS DOUBLE) THEN CAST(round_even(CAST(0.10656620021528525 AS DOUBLE) * (no2 - CAST(201.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER)
      WHEN no2 >= CAST(1131.0 AS DOUBLE) AND no2 <= CAST(2260.0 AS DOUBLE) THEN CAST(round_even(CAST(0.08768821966341896 AS DOUBLE) * (no2 - CAST(1131.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER)
      WHEN no2 >= CAST(2261.0 AS DOUBLE) AND no2 <= CAST(3000.0 AS DOUBLE) THEN CAST(round_even(CAST(0.2692828146143437 AS DOUBLE) * (no2 - CAST(2261.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER)
      ELSE 500 END AS s_no2,
  CASE WHEN o3 IS NULL OR isnan(o3) OR o3 < 0 THEN 0
      WHEN o3 >= CAST(0.0 AS DOUBLE) AND o3 <= CAST(120.0 AS DOUBLE) THEN CAST(round_even(CAST(0.4166666666666667 AS DOUBLE) * (o3 - CAST(0.0 AS DOUBLE)) + CAST(0.0 AS DOUBLE), 0) AS INTEGER)
      WHEN o3 >= CAST(121.0 AS DOUBLE) AND o3 <= CAST(235.0 AS DOUBLE) THEN CAST(round_even(CAST(0.4298245614035088 AS DOUBLE) * (o3 - CAST(121.0 AS DOUBLE)) + CAST(51.0 AS DOUBLE), 0) AS INTEGER)
      WHEN o3 >= CAST(236.0 AS DOUBLE) AND o3 <= CAST(400.0 AS DOUBLE) THEN CAST(round_even(CAST(0.6036585365853658 AS DOUBLE) * (o3 - CAST(236.0 AS DOUBLE)) + CAST(101.0 AS DOUBLE), 0) AS INTEGER)
      WHEN o3 >= CAST(401.0 AS DOUBLE) AND o3 <= CAST(800.0 AS DOUBLE) THEN CAST(round_even(CAST(0.24812030075187969 AS DOUBLE) * (o3 - CAST(401.0 AS DOUBLE)) + CAST(201.0 AS DOUBLE), 0) AS INTEGER)
      WHEN o3 >= CAST(801.0 AS DOUBLE) AND o3 <= CAST(1000.0 AS DOUBLE) THEN CAST(round_even(CAST(1.0 AS DOUBLE) * (o3 - CAST(801.0 AS DOUBLE)) + CAST(301.0 AS DOUBLE), 0) AS INTEGER)
      ELSE 500 END AS s_o3,
  (coalesce(((pm25 IS NOT NULL AND NOT isnan(pm25) AND pm25 >= 0) AND ((pm25 > CAST(15.5 AS DOUBLE) AND pm25 < CAST(15.6 AS DOUBLE)) OR (pm25 > CAST(55.4 AS DOUBLE) AND pm25 < CAST(55.5 AS DOUBLE)) OR (pm25 > CAST(150.4 AS DOUBLE) AND pm25 < CAST(150.5 AS DOUBLE)) OR (pm25 > CAST(250.4 AS DOUBLE) AND pm25 < CAST(250.5 AS DOUBLE)))), false) OR coalesce(((pm10 IS NOT NULL AND NOT isnan(pm10) AND pm10 >= 0) AND ((pm10 > CAST(50.0 AS DOUBLE) AND pm10 < CAST(51.0 AS DOUBLE)) OR (pm10 > CAST(150.0 AS DOUBLE) AND pm10 < CAST(151.0 AS DOUBLE)) OR (pm10 > CAST(350.0 AS DOUBLE) AND pm10 < CAST(351.0 AS DOUBLE)) OR (pm10 > CAST(420.0 AS DOUBLE) AND pm10 < CAST(421.0 AS DOUBLE)))), false) OR coalesce(((so2 IS NOT NULL AND NOT isnan(so2) AND so2 >= 0) AND ((so2 > CAST(52.0 AS DOUBLE) AND so2 < CAST(53.0 AS DOUBLE)) OR (so2 > CAST(180.0 AS DOUBLE) AND so2 < CAST(181.0 AS DOUBLE)) OR (so2 > CAST(400.0 AS DOUBLE) AND so2 < CAST(401.0 AS DOUBLE)) OR (so2 > CAST(800.0 AS DOUBLE) AND so2 < CAST(801.0 AS DOUBLE)))), false) OR coalesce(((co IS NOT NULL AND NOT isnan(co) AND co >= 0) AND ((co > CAST(4000.0 AS DOUBLE) AND co < CAST(4001.0 AS DOUBLE)) OR (co > CAST(8000.0 AS DOUBLE) AND co < CAST(8001.0 AS DOUBLE)) OR (co > CAST(15000.0 AS DOUBLE) AND co < CAST(15001.0 AS DOUBLE)) OR (co > CAST(30000.0 AS DOUBLE) AND co < CAST(30001.0 AS DOUBLE)))), false) OR coalesce(((no2 IS NOT NULL AND NOT isnan(no2) AND no2 >= 0) AND ((no2 > CAST(80.0 AS DOUBLE) AND no2 < CAST(81.0 AS DOUBLE)) OR (no2 > CAST(200.0 AS DOUBLE) AND no2 < CAST(201.0 AS DOUBLE)) OR (no2 > CAST(1130.0 AS DOUBLE) AND no2 < CAST(1131.0 AS DOUBLE)) OR (no2 > CAST(2260.0 AS DOUBLE) AND no2 < CAST(2261.0 AS DOUBLE)))), false) OR coalesce(((o3 IS NOT NULL AND NOT isnan(o3) AND o3 >= 0) AND ((o3 > CAST(120.0 AS DOUBLE) AND o3 < CAST(121.0 AS DOUBLE)) OR (o3 > CAST(235.0 AS DOUBLE) AND o3 < CAST(236.0 AS DOUBLE)) OR (o3 > CAST(400.0 AS DOUBLE) AND o3 < CAST(401.0 AS DOUBLE)) OR (o3 > CAST(800.0 AS DOUBLE) AND o3 < CAST(801.0 AS DOUBLE)))), false)) AS in_gap
FROM readings
