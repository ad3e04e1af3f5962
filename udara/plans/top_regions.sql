-- top_regions: reference result in DuckDB SQL over the stored tables as views.
WITH m AS (SELECT r.region_id, g.region_name, avg((CASE WHEN isnan(r.co) THEN NULL ELSE r.co END)) AS mean FROM readings r JOIN regions g ON g.region_id = r.region_id GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY mean DESC, region_id) AS INTEGER) AS rank, region_id, region_name, mean FROM m WHERE mean IS NOT NULL
QUALIFY rank <= 10
