-- missing_regions: reference result in DuckDB SQL over the stored tables as views.
WITH h AS (SELECT date_trunc('hour', max(ts)) AS h FROM readings)
SELECT g.region_id, g.region_name, g.latitude, g.longitude FROM regions g
WHERE NOT EXISTS (SELECT 1 FROM readings r, h WHERE r.region_id = g.region_id AND r.ts = h.h)
