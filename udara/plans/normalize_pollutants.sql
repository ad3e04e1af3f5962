-- normalize_pollutants: reference result in DuckDB SQL over the stored tables as views.
WITH items AS (SELECT p.*, i AS pos, json_extract(p.body, '$.list[' || i || ']') AS it FROM payloads p, LATERAL (SELECT unnest(range(CAST(json_array_length(p.body, '$.list') AS BIGINT))) AS i) WHERE (coalesce(json_valid(p.body), false) AND json_type(p.body) = 'OBJECT') AND json_type(p.body, '$.list') = 'ARRAY'),
k AS (SELECT unnest(json_keys(json_extract(it, '$.components'))) AS key_text FROM items WHERE json_type(it, '$.components') = 'OBJECT'),
c AS (SELECT key_text, count(*) AS occurrences, upper(regexp_replace(key_text, '[._\s]', '', 'g')) AS u FROM k GROUP BY key_text)
SELECT key_text, CASE WHEN contains(u, 'PM25') THEN 'PM25' WHEN contains(u, 'PM10') THEN 'PM10' WHEN contains(u, 'SO2') THEN 'SO2'
  WHEN contains(u, 'CO') THEN 'CO' WHEN contains(u, 'NO2') THEN 'NO2' WHEN contains(u, 'O3') OR contains(u, 'OZON') THEN 'O3' END AS pollutant, occurrences FROM c
