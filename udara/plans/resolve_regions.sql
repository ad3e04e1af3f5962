-- resolve_regions: reference result in DuckDB SQL over the stored tables as views.
WITH names AS (SELECT region_name, min(region_id) AS region_id FROM regions GROUP BY 1),
c AS (SELECT city, count(*) AS lines FROM upload_rows GROUP BY city)
SELECT c.city, n.region_id, c.lines, n.region_id IS NOT NULL AS known FROM c LEFT JOIN names n ON n.region_name = c.city
