-- ingest_current_hour: reference result in DuckDB SQL over the stored tables as views.
WITH cand AS (SELECT region_id, requested_for AS ts, CASE WHEN coalesce(json_exists(json_extract(body, '$.list[0].components'), '$.pm2_5'), false) THEN TRY_CAST(json_extract_string(json_extract(body, '$.list[0].components'), '$.pm2_5') AS DOUBLE) ELSE 0.0 END AS pm25, CASE WHEN coalesce(json_exists(json_extract(body, '$.list[0].components'), '$.pm10'), false) THEN TRY_CAST(json_extract_string(json_extract(body, '$.list[0].components'), '$.pm10') AS DOUBLE) ELSE 0.0 END AS pm10, CASE WHEN coalesce(json_exists(json_extract(body, '$.list[0].components'), '$.so2'), false) THEN TRY_CAST(json_extract_string(json_extract(body, '$.list[0].components'), '$.so2') AS DOUBLE) ELSE 0.0 END AS so2, CASE WHEN coalesce(json_exists(json_extract(body, '$.list[0].components'), '$.co'), false) THEN TRY_CAST(json_extract_string(json_extract(body, '$.list[0].components'), '$.co') AS DOUBLE) ELSE 0.0 END AS co, CASE WHEN coalesce(json_exists(json_extract(body, '$.list[0].components'), '$.no2'), false) THEN TRY_CAST(json_extract_string(json_extract(body, '$.list[0].components'), '$.no2') AS DOUBLE) ELSE 0.0 END AS no2, CASE WHEN coalesce(json_exists(json_extract(body, '$.list[0].components'), '$.o3'), false) THEN TRY_CAST(json_extract_string(json_extract(body, '$.list[0].components'), '$.o3') AS DOUBLE) ELSE 0.0 END AS o3,
  row_number() OVER (PARTITION BY region_id, requested_for ORDER BY fetched_at, payload_id) AS rn
  FROM payloads WHERE endpoint = 'current' AND status_code = 200 AND (coalesce(json_valid(body), false) AND json_type(body) = 'OBJECT') AND json_type(body, '$.list') = 'ARRAY'
  AND json_type(body, '$.list[0].components') = 'OBJECT' AND region_id IN (SELECT region_id FROM regions))
SELECT region_id, ts, pm25, pm10, so2, co, no2, o3 FROM cand c WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM readings r WHERE r.region_id = c.region_id AND r.ts = c.ts)
