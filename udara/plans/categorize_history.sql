-- categorize_history: reference result in DuckDB SQL over the stored tables as views.
SELECT index_id, score, CASE WHEN score = 0 THEN 'Menunggu Data' WHEN score <= 50 THEN 'Baik' WHEN score <= 100 THEN 'Sedang' WHEN score <= 200 THEN 'Tidak Sehat' WHEN score <= 300 THEN 'Sangat Tidak Sehat' ELSE 'Berbahaya' END AS label, CASE lower(trim(category)) WHEN 'baik' THEN 'BAIK' WHEN 'good' THEN 'BAIK' WHEN 'sedang' THEN 'SEDANG' WHEN 'moderate' THEN 'SEDANG' WHEN 'tidak sehat' THEN 'TIDAK SEHAT' WHEN 'unhealthy' THEN 'TIDAK SEHAT' WHEN 'sangat tidak sehat' THEN 'SANGAT TIDAK SEHAT' WHEN 'very unhealthy' THEN 'SANGAT TIDAK SEHAT' WHEN 'v. unhealthy' THEN 'SANGAT TIDAK SEHAT' WHEN 'berbahaya' THEN 'BERBAHAYA' WHEN 'hazardous' THEN 'BERBAHAYA' WHEN 'menunggu data' THEN 'MENUNGGU DATA' WHEN 'waiting for data' THEN 'MENUNGGU DATA' ELSE upper(category) END AS display,
  coalesce(category = (CASE WHEN score = 0 THEN 'Menunggu Data' WHEN score <= 50 THEN 'Baik' WHEN score <= 100 THEN 'Sedang' WHEN score <= 200 THEN 'Tidak Sehat' WHEN score <= 300 THEN 'Sangat Tidak Sehat' ELSE 'Berbahaya' END) OR (score = 0 AND category = 'Data Tidak Valid (<75%)'), false) AS consistent
FROM index_history
