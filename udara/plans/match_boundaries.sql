-- match_boundaries: reference result in DuckDB SQL over the stored tables as views.
WITH t AS (SELECT max(ts) AS t FROM index_history),
h AS (SELECT h.* FROM index_history h, t WHERE h.ts = t.t AND h.region_id IS NOT NULL),
one AS (SELECT * EXCLUDE rn FROM (SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY index_id DESC) AS rn FROM h) WHERE rn = 1),
snap AS (SELECT o.region_id, g.region_name, o.ts, o.ts + INTERVAL 7 HOUR AS local_ts, o.score, o.category, o.dominant FROM one o JOIN regions g ON g.region_id = o.region_id),
snapshot AS (SELECT *, (SELECT count(*) FROM snap) AS region_count FROM snap)
,
a AS (SELECT feature_id, kabkot, regexp_replace(replace(replace(replace(upper(kabkot), 'KABUPATEN', ''), 'KOTA', ''), 'KAB.', ''), '[^A-Z]', '', 'g') AS name_key,
  upper(trim(regexp_replace(kabkot, ' +', ' ', 'g'))) AS ex FROM areas),
r AS (SELECT region_id, upper(region_name) AS un, regexp_replace(replace(replace(replace(upper(region_name), 'KABUPATEN', ''), 'KOTA', ''), 'KAB.', ''), '[^A-Z]', '', 'g') AS k FROM regions),
m AS (SELECT a.feature_id, a.kabkot, a.name_key, coalesce(min(CASE WHEN r.un = a.ex THEN r.region_id END), min(r.region_id)) AS region_id, count(r.region_id) > 1 AS ambiguous
  FROM a LEFT JOIN r ON r.k = a.name_key AND r.k <> '' AND a.kabkot IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.*, s.score FROM m LEFT JOIN snapshot s ON s.region_id = m.region_id
