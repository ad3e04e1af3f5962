-- diurnal_profile: reference result in DuckDB SQL over the stored tables as views.
SELECT CAST(hour(ts) AS INTEGER) AS hour, avg((CASE WHEN isnan(pm25) THEN NULL ELSE pm25 END)) AS pm25, avg((CASE WHEN isnan(pm10) THEN NULL ELSE pm10 END)) AS pm10, avg((CASE WHEN isnan(so2) THEN NULL ELSE so2 END)) AS so2, avg((CASE WHEN isnan(co) THEN NULL ELSE co END)) AS co, avg((CASE WHEN isnan(no2) THEN NULL ELSE no2 END)) AS no2, avg((CASE WHEN isnan(o3) THEN NULL ELSE o3 END)) AS o3 FROM readings GROUP BY 1
