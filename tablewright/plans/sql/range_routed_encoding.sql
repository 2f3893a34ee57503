WITH all_cells AS (
    SELECT account_id, CASE WHEN y IN (0, 1) THEN y END AS y, feature, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM churn_accounts UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS('^var([0-9]{1,2}|1[0-8][0-9]|190)$')))
), cells AS (
    SELECT * FROM all_cells WHERE feature IN (
        SELECT feature FROM all_cells WHERE y IS NOT NULL
        GROUP BY feature HAVING count(*) FILTER (x IS NULL) / count(*) <= 0.3
    )
), filled AS (
    SELECT account_id, y, feature, coalesce(x, avg(x) FILTER (y IS NOT NULL) OVER (PARTITION BY feature)) AS x
    FROM cells
), edges AS (
    SELECT feature, min(x) AS lo, max(x) AS hi, list_distinct(quantile_cont(x, [0.2, 0.4, 0.6, 0.8])) AS cuts
    FROM filled WHERE y IS NOT NULL AND feature IN ('var28', 'var38') GROUP BY feature
), categories AS (
    SELECT account_id, y, feature,
           coalesce(len([c FOR c IN cuts IF c > lo AND c < hi AND c <= x + 1e-6]), CAST(trunc(x) AS BIGINT)) AS category
    FROM filled LEFT JOIN edges USING (feature)
), blended AS (
    SELECT *, avg(y) OVER (PARTITION BY feature) AS overall, avg(y) OVER alike AS own,
           1 / (1 + exp((20 - count(y) OVER alike) / 10)) AS trust
    FROM categories WINDOW alike AS (PARTITION BY feature, category)
)
SELECT account_id, feature, category, coalesce(trust * own + (1 - trust) * overall, overall) AS encoded FROM blended
