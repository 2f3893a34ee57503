WITH cells AS (
    SELECT * FROM (
        SELECT sample_id, unnest(measures) AS x, unnest(range(64)) AS slot FROM tissue_samples WHERE len(measures) = 64
    )
    QUALIFY count(*) FILTER (isfinite(x)) OVER (PARTITION BY sample_id) = 64
), scores AS (
    SELECT sample_id, coalesce(abs(x - avg(x) OVER measure) / nullif(stddev_pop(x) OVER measure, 0), 0) AS z
    FROM cells WINDOW measure AS (PARTITION BY slot)
)
SELECT sample_id, max(z) AS max_abs_z, CAST(count(*) FILTER (z >= 3) AS INTEGER) AS n_extreme,
       n_extreme > 0 AS drop_any, n_extreme / 64 > 0.2 AS drop_share
FROM scores GROUP BY sample_id
