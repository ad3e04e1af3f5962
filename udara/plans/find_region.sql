-- find_region: reference result in DuckDB SQL over the stored tables as views.
SELECT 'raya' AS term, region_id, region_name FROM regions WHERE contains(lower(region_name), lower('raya'))
ORDER BY region_id LIMIT 1
