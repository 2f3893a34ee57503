WITH used AS (
    SELECT * FROM outlet_sales WHERE isfinite(item_outlet_sales)
), numbers AS (
    SELECT row_id, feature, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM used UNPIVOT INCLUDE NULLS (cell FOR feature IN (item_weight, item_visibility, item_mrp, item_outlet_sales))
), levels AS (
    SELECT row_id, feature, CASE WHEN x IS NOT NULL THEN CAST(
               10 * (rank() OVER (PARTITION BY feature ORDER BY x) - 1) // count(x) OVER (PARTITION BY feature)
           AS VARCHAR) END AS level
    FROM numbers
    UNION ALL
    SELECT row_id, feature, level
    FROM (SELECT row_id, COLUMNS('^(item_fat_content|item_type|outlet_.*)$')::VARCHAR FROM used)
    UNPIVOT INCLUDE NULLS (level FOR feature IN (COLUMNS(* EXCLUDE row_id)))
), cells AS (
    SELECT own.feature, own.level AS a, target.level AS b, CAST(count(*) AS DOUBLE) AS o
    FROM levels own JOIN levels target ON own.row_id = target.row_id
    WHERE target.feature = 'item_outlet_sales' AND own.feature <> 'item_outlet_sales' GROUP BY ALL
), margins AS (
    SELECT *, sum(o) OVER (PARTITION BY feature) AS n, sum(o) OVER (PARTITION BY feature, a) AS n_a,
           sum(o) OVER (PARTITION BY feature, b) AS n_b
    FROM cells
), scores AS (
    SELECT feature, count(DISTINCT [a]) AS n_levels, sum(o / n * ln(o * n / n_a / n_b)) AS mi
    FROM margins GROUP BY feature
)
SELECT *, CAST(row_number() OVER (ORDER BY round(mi, 9) DESC, feature) AS INTEGER) AS place FROM scores
