WITH sales AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(item_visibility) THEN nullif(item_visibility, 0) END AS item_visibility,
        CASE WHEN isfinite(item_outlet_sales) THEN item_outlet_sales END AS item_outlet_sales
    ) FROM outlet_sales
), learned AS (
    SELECT item_type, outlet_type, avg(item_visibility) AS group_visibility
    FROM sales WHERE item_outlet_sales IS NOT NULL GROUP BY item_type, outlet_type
)
SELECT row_id, 2013 - outlet_establishment_year AS outlet_age,
       CASE WHEN item_fat_content IN ('low fat', 'LF') THEN 'Low Fat' WHEN item_fat_content = 'reg' THEN 'Regular'
            ELSE item_fat_content END AS fat_content,
       item_identifier[1:2] AS item_class, coalesce(item_visibility, group_visibility) AS visibility,
       visibility / nullif(group_visibility, 0) AS visibility_ratio, item_outlet_sales
FROM sales LEFT JOIN learned USING (item_type, outlet_type)
