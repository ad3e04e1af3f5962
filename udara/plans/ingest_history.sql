-- ingest_history: reference result in DuckDB SQL over the stored tables as views.
WITH items AS (SELECT p.*, i AS pos, json_extract(p.body, '$.list[' || i || ']') AS it FROM payloads p, LATERAL (SELECT unnest(range(CAST(json_array_length(p.body, '$.list') AS BIGINT))) AS i) WHERE (coalesce(json_valid(p.body), false) AND json_type(p.body) = 'OBJECT') AND json_type(p.body, '$.list') = 'ARRAY'),
h AS (SELECT region_id, fetched_at, payload_id, pos, TRY_CAST(json_extract_string(it, '$.dt') AS BIGINT) AS dt, json_extract(it, '$.components') AS comp
  FROM items WHERE endpoint = 'history' AND status_code = 200),
cand AS (SELECT region_id, make_timestamp(dt * 1000000) AS ts, CASE WHEN coalesce(json_exists(comp, '$.pm2_5'), false) THEN TRY_CAST(json_extract_string(comp, '$.pm2_5') AS DOUBLE) ELSE 0.0 END AS pm25, CASE WHEN coalesce(json_exists(comp, '$.pm10'), false) THEN TRY_CAST(json_extract_string(comp, '$.pm10') AS DOUBLE) ELSE 0.0 END AS pm10, CASE WHEN coalesce(json_exists(comp, '$.so2'), false) THEN TRY_CAST(json_extract_string(comp, '$.so2') AS DOUBLE) ELSE 0.0 END AS so2, CASE WHEN coalesce(json_exists(comp, '$.co'), false) THEN TRY_CAST(json_extract_string(comp, '$.co') AS DOUBLE) ELSE 0.0 END AS co, CASE WHEN coalesce(json_exists(comp, '$.no2'), false) THEN TRY_CAST(json_extract_string(comp, '$.no2') AS DOUBLE) ELSE 0.0 END AS no2, CASE WHEN coalesce(json_exists(comp, '$.o3'), false) THEN TRY_CAST(json_extract_string(comp, '$.o3') AS DOUBLE) ELSE 0.0 END AS o3,
  row_number() OVER (PARTITION BY region_id, dt ORDER BY fetched_at, payload_id, pos) AS rn FROM h WHERE dt IS NOT NULL)
SELECT region_id, ts, pm25, pm10, so2, co, no2, o3 FROM cand c WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM readings r WHERE r.region_id = c.region_id AND r.ts = c.ts)
