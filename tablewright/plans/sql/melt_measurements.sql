SELECT mix_id, feature, CASE WHEN isfinite(cell) THEN cell END AS amount
FROM concrete_mixes UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE mix_id)))
