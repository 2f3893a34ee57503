WITH reports AS (
    SELECT COLUMNS(* EXCLUDE (obs_id, obs_date, received_at))::VARCHAR FROM (SELECT DISTINCT * FROM weather_days)
), counts AS (
    SELECT location_name, feature, count(*) AS n_reports,
           count(*) FILTER (cell IS NULL OR cell IN ('nan', '-nan', 'inf', '-inf')) AS n_null
    FROM reports UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE location_name)))
    GROUP BY location_name, feature
)
SELECT location_name, feature, n_reports, n_null / n_reports AS null_share,
       sum(n_null) OVER everywhere / sum(n_reports) OVER everywhere AS overall_share,
       overall_share >= 0.35 AS too_sparse
FROM counts WINDOW everywhere AS (PARTITION BY feature) QUALIFY location_name IS NOT NULL
