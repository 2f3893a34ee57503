WITH sales AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(item_weight) THEN item_weight END AS item_weight,
        CASE WHEN isfinite(item_visibility) THEN item_visibility END AS item_visibility,
        CASE WHEN isfinite(item_mrp) THEN item_mrp END AS item_mrp,
        CASE WHEN isfinite(item_outlet_sales) THEN item_outlet_sales END AS item_outlet_sales
    ) FROM outlet_sales
)
SELECT row_id, item_mrp / nullif(item_weight, 0) AS price_per_weight,
       CASE WHEN item_outlet_sales > -1 THEN ln(1 + item_outlet_sales) END AS log_sales,
       if(item_weight > 0, 1, 0) + if(item_visibility > 0, 1, 0) + if(item_mrp > 0, 1, 0) AS n_positive,
       list_avg([item_weight, item_visibility, item_mrp]) AS row_mean,
       string_split(outlet_type, ' ')[1] AS outlet_family,
       CASE WHEN contains(outlet_type, ' ') THEN outlet_type[strpos(outlet_type, ' ') + 1:] END AS outlet_level,
       item_type || '_' || outlet_size AS type_and_size,
       CASE WHEN outlet_identifier IS NOT NULL THEN avg(item_mrp) OVER outlet END AS outlet_mean_price,
       nullif(count(outlet_identifier) OVER outlet, 0) / count(outlet_identifier) OVER () AS outlet_share
FROM sales WINDOW outlet AS (PARTITION BY outlet_identifier)
