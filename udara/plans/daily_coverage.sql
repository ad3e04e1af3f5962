-- daily_coverage: reference result in DuckDB SQL over the stored tables as views.
WITH h AS (SELECT region_id, CAST(ts AS DATE) AS day, hour(ts) AS hr, count(*) AS n,
  max(CASE WHEN pm25 IS NOT NULL AND NOT isnan(pm25) AND pm25 >= 0 THEN 1 ELSE 0 END) AS v_pm25,
  max(CASE WHEN pm10 IS NOT NULL AND NOT isnan(pm10) AND pm10 >= 0 THEN 1 ELSE 0 END) AS v_pm10,
  max(CASE WHEN so2 IS NOT NULL AND NOT isnan(so2) AND so2 >= 0 THEN 1 ELSE 0 END) AS v_so2,
  max(CASE WHEN co IS NOT NULL AND NOT isnan(co) AND co >= 0 THEN 1 ELSE 0 END) AS v_co,
  max(CASE WHEN no2 IS NOT NULL AND NOT isnan(no2) AND no2 >= 0 THEN 1 ELSE 0 END) AS v_no2,
  max(CASE WHEN o3 IS NOT NULL AND NOT isnan(o3) AND o3 >= 0 THEN 1 ELSE 0 END) AS v_o3
  FROM readings GROUP BY 1, 2, 3)
SELECT region_id, day, CAST(sum(n) AS BIGINT) AS rows, count(*) AS hours,
  CAST(sum(v_pm25) AS BIGINT) AS valid_hours_pm25, CAST(sum(v_pm10) AS BIGINT) AS valid_hours_pm10,
  CAST(sum(v_so2) AS BIGINT) AS valid_hours_so2, CAST(sum(v_co) AS BIGINT) AS valid_hours_co,
  CAST(sum(v_no2) AS BIGINT) AS valid_hours_no2, CAST(sum(v_o3) AS BIGINT) AS valid_hours_o3,
  greatest(sum(v_pm25), sum(v_pm10), sum(v_so2), sum(v_co), sum(v_no2), sum(v_o3)) >= 18 AS index_ready
FROM h GROUP BY 1, 2
