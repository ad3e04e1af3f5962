-- latest_snapshot: reference result in DuckDB SQL over the stored tables as views.
WITH t AS (SELECT max(ts) AS t FROM index_history),
h AS (SELECT h.* FROM index_history h, t WHERE h.ts = t.t AND h.region_id IS NOT NULL),
one AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY index_id DESC) AS rn FROM h) WHERE rn = 1),
snap AS (SELECT o.region_id, g.region_name, o.ts, o.ts + INTERVAL 7 HOUR AS local_ts, o.score, o.category, o.dominant FROM one o JOIN regions g ON g.region_id = o.region_id),
snapshot AS (SELECT *, (SELECT count(*) FROM snap) AS region_count FROM snap)
SELECT * FROM snapshot
