-- refetch_plan: reference result in DuckDB SQL over the stored tables as views.
WITH hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-05-18 00:00:00', (SELECT date_trunc('hour', max(ts)) FROM readings), INTERVAL 1 HOUR)) AS h),
missing AS (SELECT region_id, h FROM regions, hours ANTI JOIN readings r ON r.region_id = regions.region_id AND r.ts = hours.h),
runs AS (SELECT *, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY region_id ORDER BY h) AS run FROM missing)
SELECT r.region_id, g.latitude, g.longitude, min(h) AS window_start, max(h) + INTERVAL 1 HOUR AS window_end, count(*) AS hours
FROM runs r JOIN regions g ON g.region_id = r.region_id GROUP BY r.region_id, g.latitude, g.longitude, run
