SELECT row_id, row_number() OVER falling AS place,
       (rank() OVER (ORDER BY sales) + count(*) OVER (ORDER BY sales)) / 2 / count(*) OVER () AS pct_rank,
       sum(sales) OVER falling AS running_total, running_total / nullif(sum(sales) OVER (), 0) AS running_share,
       place <= 10 AS in_top_ten
FROM (SELECT row_id, item_outlet_sales AS sales FROM outlet_sales WHERE isfinite(item_outlet_sales))
WINDOW falling AS (ORDER BY sales DESC, row_id)
