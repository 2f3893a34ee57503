WITH used AS (
    SELECT item_type, outlet_establishment_year AS opened,
           if(isfinite(item_outlet_sales), item_outlet_sales, 0) AS sales
    FROM outlet_sales WHERE item_type IS NOT NULL AND outlet_establishment_year IS NOT NULL
)
SELECT item_type,
       sum(if(opened BETWEEN 1970 AND 1979, sales, 0)) AS sales_1970s,
       sum(if(opened BETWEEN 1980 AND 1989, sales, 0)) AS sales_1980s,
       sum(if(opened BETWEEN 1990 AND 1999, sales, 0)) AS sales_1990s,
       sum(if(opened BETWEEN 2000 AND 2009, sales, 0)) AS sales_2000s,
       sum(if(opened BETWEEN 2010 AND 2019, sales, 0)) AS sales_2010s,
       sum(if(opened NOT BETWEEN 1970 AND 2019, sales, 0)) AS sales_other
FROM used GROUP BY item_type
