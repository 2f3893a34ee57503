WITH sales AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(item_weight) THEN item_weight END AS item_weight,
        CASE WHEN isfinite(item_outlet_sales) THEN item_outlet_sales END AS item_outlet_sales
    ) FROM outlet_sales
)
SELECT min(row_id) AS first_row_id, item_identifier, item_type, item_fat_content, item_weight,
       count(item_outlet_sales) AS n_train, count(*) - count(item_outlet_sales) AS n_score
FROM sales GROUP BY ALL
