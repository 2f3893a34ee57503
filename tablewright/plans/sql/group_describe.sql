WITH cells AS (
    SELECT outlet_identifier, feature, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM outlet_sales
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (item_weight, item_visibility, item_mrp, item_outlet_sales))
    WHERE outlet_identifier IS NOT NULL
)
SELECT outlet_identifier, feature,
       count(x) AS n, coalesce(sum(x), 0) AS total, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, median(x) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM cells GROUP BY outlet_identifier, feature
