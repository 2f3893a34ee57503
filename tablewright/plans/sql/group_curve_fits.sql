WITH pairs AS (
    SELECT outlet_identifier, item_mrp AS x, item_outlet_sales AS y FROM outlet_sales
    WHERE outlet_identifier IS NOT NULL AND isfinite(item_mrp) AND isfinite(item_outlet_sales)
), residuals AS (
    SELECT *, x * x - regr_slope(x * x, x) OVER (PARTITION BY outlet_identifier) * x AS curved FROM pairs
), fits AS (
    SELECT outlet_identifier, count(*) AS n, count(DISTINCT x) AS xs, count(DISTINCT y) AS ys,
           regr_intercept(y, x) AS a, regr_slope(y, x) AS b, corr(y, x) AS strength,
           regr_intercept(x * x, x) AS square_a, regr_slope(x * x, x) AS square_b,
           CASE WHEN count(DISTINCT x) > 2 THEN regr_slope(y, curved) END AS c2
    FROM residuals GROUP BY outlet_identifier
)
SELECT outlet_identifier, n, CASE WHEN xs > 1 THEN a END AS intercept, CASE WHEN xs > 1 THEN b END AS slope,
       CASE WHEN xs > 1 AND ys > 1 THEN strength END AS r, a - c2 * square_a AS c0, b - c2 * square_b AS c1, c2
FROM fits
