WITH sales AS (
    SELECT row_id, outlet_identifier,
        CASE WHEN isfinite(item_mrp) THEN item_mrp END AS price,
        CASE WHEN isfinite(item_outlet_sales) THEN item_outlet_sales END AS sold
    FROM outlet_sales WHERE outlet_identifier IS NOT NULL
), fenced AS (
    SELECT *, count(*) OVER outlet AS n_group,
        quantile_cont(sold, 0.25) OVER outlet AS q25, quantile_cont(sold, 0.75) OVER outlet AS q75
    FROM sales WINDOW outlet AS (PARTITION BY outlet_identifier)
)
SELECT row_id, outlet_identifier, n_group, count(*) OVER outlet AS n_kept,
    sold - avg(sold) OVER outlet AS centered_sales, price / nullif(sum(sold) OVER outlet, 0) AS price_over_sales
FROM fenced
WHERE sold BETWEEN q25 - (1.5 * (q75 - q25) + 1e-9) AND q75 + (1.5 * (q75 - q25) + 1e-9)
WINDOW outlet AS (PARTITION BY outlet_identifier)
