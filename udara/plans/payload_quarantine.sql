-- payload_quarantine: reference result in DuckDB SQL over the stored tables as views.
SELECT payload_id, region_id, endpoint, fetched_at, reason FROM (SELECT *, CASE
  WHEN status_code <> 200 THEN 'http_error'
  WHEN raw IS NULL OR trim(raw) = '' THEN 'no_body'
  WHEN NOT coalesce(json_type(body) = 'OBJECT', false) THEN 'bad_json'
  WHEN coalesce(json_type(body, '$.list'), '') <> 'ARRAY' OR json_array_length(body, '$.list') = 0 THEN 'empty_list'
  WHEN NOT coalesce(list_contains(json_type(body, '$.list[*].components'), 'OBJECT'), false) THEN 'no_components' END AS reason
  FROM (SELECT payload_id, region_id, endpoint, fetched_at, status_code, raw, CASE WHEN coalesce(json_valid(raw), false) THEN raw END AS body FROM (SELECT *, body AS raw FROM payloads))) WHERE reason IS NOT NULL
