WITH sales AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(item_weight) THEN item_weight END AS item_weight,
        CASE WHEN isfinite(item_visibility) THEN item_visibility END AS item_visibility,
        CASE WHEN isfinite(item_mrp) THEN item_mrp END AS item_mrp,
        CASE WHEN isfinite(item_outlet_sales) THEN item_outlet_sales END AS item_outlet_sales
    ) FROM outlet_sales
), cells AS (
    SELECT row_id, item_outlet_sales, feature, x
    FROM sales UNPIVOT INCLUDE NULLS (x FOR feature IN (item_weight, item_visibility, item_mrp))
), learned AS (
    SELECT feature, avg(x) AS mean, coalesce(nullif(stddev_pop(x), 0), 1) AS deviation, median(x) AS middle,
           coalesce(nullif(quantile_cont(x, 0.75) - quantile_cont(x, 0.25), 0), 1) AS spread
    FROM cells WHERE item_outlet_sales IS NOT NULL GROUP BY feature
)
SELECT row_id,
       max((x - mean) / deviation) FILTER (feature = 'item_weight') AS weight_standard,
       max((x - mean) / deviation) FILTER (feature = 'item_visibility') AS visibility_standard,
       max((x - mean) / deviation) FILTER (feature = 'item_mrp') AS price_standard,
       max((x - middle) / spread) FILTER (feature = 'item_weight') AS weight_robust,
       max((x - middle) / spread) FILTER (feature = 'item_visibility') AS visibility_robust,
       max((x - middle) / spread) FILTER (feature = 'item_mrp') AS price_robust
FROM cells LEFT JOIN learned USING (feature) GROUP BY row_id
