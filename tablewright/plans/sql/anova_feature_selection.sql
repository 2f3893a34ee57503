WITH all_cells AS (
    SELECT account_id, CASE WHEN y IN (0, 1) THEN y END AS y, feature, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM churn_accounts UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS('^var([0-9]{1,2}|1[0-8][0-9]|190)$')))
), cells AS (
    SELECT * FROM all_cells WHERE feature IN (
        SELECT feature FROM all_cells WHERE y IS NOT NULL
        GROUP BY feature HAVING count(*) FILTER (x IS NULL) / count(*) <= 0.3
    )
), filled AS (
    SELECT y, feature, avg(x) OVER (PARTITION BY feature) AS overall, coalesce(x, overall) AS v
    FROM cells WHERE y IS NOT NULL
), classes AS (
    SELECT feature, count(*) AS n, count(*) * (avg(v) - min(overall)) ** 2 AS explained,
           count(*) * var_pop(v) AS left_over
    FROM filled GROUP BY feature, y
), scores AS (
    SELECT feature, CASE WHEN count(*) = 2 THEN sum(explained) * (sum(n) - 2) / nullif(sum(left_over), 0) END AS f_score
    FROM classes GROUP BY feature
)
SELECT feature, f_score,
       CAST(row_number() OVER (ORDER BY round(f_score, 6) DESC NULLS LAST, CAST(feature[4:] AS INTEGER)) AS INTEGER)
           AS place,
       place <= 10 AND f_score IS NOT NULL AS selected
FROM scores
