-- stamp_active_model: reference result in DuckDB SQL over the stored tables as views.
SELECT CASE WHEN count(*) FILTER (WHERE coalesce(is_active, false)) > 0 THEN min(model_id) FILTER (WHERE coalesce(is_active, false)) ELSE coalesce(max(model_id), 0) + 1 END AS model_id,
  CASE WHEN count(*) FILTER (WHERE coalesce(is_active, false)) > 0 THEN arg_min(algorithm, model_id) FILTER (WHERE coalesce(is_active, false)) ELSE 'GradientBoostedTrees-24h' END AS algorithm,
  CASE WHEN count(*) FILTER (WHERE coalesce(is_active, false)) > 0 THEN arg_min(version, model_id) FILTER (WHERE coalesce(is_active, false)) ELSE 'v1.0' END AS version,
  count(*) FILTER (WHERE coalesce(is_active, false)) = 0 AS registered FROM models
