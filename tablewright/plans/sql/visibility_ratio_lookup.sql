WITH sales AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(item_visibility) THEN nullif(item_visibility, 0) END AS item_visibility,
        CASE WHEN isfinite(item_outlet_sales) THEN item_outlet_sales END AS item_outlet_sales
    ) FROM outlet_sales
), learned AS (
    SELECT item_type, outlet_type, avg(item_visibility) AS group_visibility, avg(item_outlet_sales) AS group_sales
    FROM sales WHERE item_outlet_sales IS NOT NULL GROUP BY item_type, outlet_type
)
SELECT row_id, group_sales IS NOT NULL AS group_seen, group_visibility, group_sales,
       item_visibility / nullif(group_visibility, 0) AS visibility_ratio
FROM sales LEFT JOIN learned USING (item_type, outlet_type) WHERE item_outlet_sales IS NULL
