WITH sales AS (
    SELECT * REPLACE (
        CASE WHEN isfinite(item_mrp) THEN item_mrp END AS item_mrp,
        CASE WHEN isfinite(item_outlet_sales) THEN item_outlet_sales END AS item_outlet_sales
    ) FROM outlet_sales
), outlets AS (
    SELECT outlet_identifier, avg(item_mrp) AS price, avg(item_outlet_sales) AS mean, sum(item_outlet_sales) AS total
    FROM sales GROUP BY outlet_identifier
)
SELECT row_id, item_mrp - price AS centered_price, item_outlet_sales - mean AS centered_sales,
       item_mrp / nullif(total, 0) AS price_over_sales
FROM sales LEFT JOIN outlets USING (outlet_identifier)
