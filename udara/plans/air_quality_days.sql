-- air_quality_days: reference result in DuckDB SQL over the stored tables as views.
WITH cur AS (SELECT * FROM index_history WHERE region_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY region_id, ts ORDER BY index_id DESC) = 1),
days AS (SELECT region_id, CAST(ts + INTERVAL 7 HOUR AS DATE) AS day, CAST(round_even(avg(score), 0) AS INTEGER) AS score FROM cur GROUP BY 1, 2),
worst AS (SELECT *, date_trunc('month', day) AS month FROM days QUALIFY row_number() OVER (PARTITION BY region_id, date_trunc('month', day) ORDER BY score DESC, day) = 1),
m AS (SELECT region_id, date_trunc('month', day) AS month, count(*) AS days, count(*) FILTER (WHERE score BETWEEN 1 AND 50) AS good,
  count(*) FILTER (WHERE score BETWEEN 51 AND 100) AS moderate, count(*) FILTER (WHERE score BETWEEN 101 AND 200) AS unhealthy,
  count(*) FILTER (WHERE score BETWEEN 201 AND 300) AS very_unhealthy, count(*) FILTER (WHERE score > 300) AS hazardous,
  count(*) FILTER (WHERE score = 0) AS no_data FROM days GROUP BY 1, 2)
SELECT m.region_id, g.region_name, CAST(m.month AS DATE) AS month, m.days, good, moderate, unhealthy, very_unhealthy, hazardous, no_data,
  w.day AS worst_date, w.score AS worst_score
FROM m JOIN worst w ON w.region_id = m.region_id AND w.month = m.month LEFT JOIN regions g ON g.region_id = m.region_id
