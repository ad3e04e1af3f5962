-- unhealthy_episodes: reference result in DuckDB SQL over the stored tables as views.
WITH cur AS (SELECT * FROM index_history WHERE region_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY region_id, ts ORDER BY index_id DESC) = 1),
valid AS (SELECT *, lag(score) OVER w AS score0, lag(ts) OVER w AS ts0, max(ts) OVER (PARTITION BY region_id) AS latest
  FROM cur WHERE score > 0 WINDOW w AS (PARTITION BY region_id ORDER BY ts)),
runs AS (SELECT *, sum(CASE WHEN score > 100 AND score0 > 100 AND ts < ts0 + INTERVAL 24 HOUR THEN 0 ELSE 1 END)
  OVER (PARTITION BY region_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM valid),
ep AS (SELECT *, count(*) OVER r AS hours, min(ts) OVER r AS start_ts, max(ts) OVER r AS end_ts FROM runs WHERE score > 100
  WINDOW r AS (PARTITION BY region_id, run)),
peak AS (SELECT * FROM ep QUALIFY row_number() OVER (PARTITION BY region_id, run ORDER BY score DESC, ts) = 1)
SELECT p.region_id, g.region_name, start_ts, end_ts, hours, ts AS peak_ts, score AS peak_score, category, dominant, end_ts = latest AS ongoing
FROM peak p LEFT JOIN regions g ON g.region_id = p.region_id
