WITH all_cells AS (
    SELECT account_id, CASE WHEN y IN (0, 1) THEN y END AS y, feature, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM churn_accounts UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS('^var([0-9]{1,2}|1[0-8][0-9]|190)$')))
), cells AS (
    SELECT * FROM all_cells WHERE feature IN (
        SELECT feature FROM all_cells WHERE y IS NOT NULL
        GROUP BY feature HAVING count(*) FILTER (x IS NULL) / count(*) <= 0.3
    )
), learned AS (
    SELECT feature, avg(x) AS by_mean, median(x) AS by_median, min(x) AS lo, max(x) AS hi,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM cells WHERE y IS NOT NULL GROUP BY feature
)
SELECT account_id, feature, by_mean, by_median,
       if(lo < q1 - 1.5 * (q3 - q1) OR hi > q3 + 1.5 * (q3 - q1), by_median, by_mean) AS by_spread,
       if(lo = 0, 0, by_mean) AS by_zero
FROM cells JOIN learned USING (feature) WHERE x IS NULL
