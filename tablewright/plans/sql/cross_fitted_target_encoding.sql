WITH cells AS (
    SELECT row_id, CASE WHEN isfinite(item_outlet_sales) THEN item_outlet_sales END AS y, feature, level
    FROM outlet_sales
    UNPIVOT INCLUDE NULLS (level FOR feature IN (item_identifier, item_type, outlet_identifier, outlet_size))
), bases AS (
    SELECT * FROM (SELECT *, unnest(range(-1, 5)) AS fold FROM cells)
    WHERE y IS NOT NULL AND (row_id % 5 + 5) % 5 <> fold
), overall AS (
    SELECT feature, fold, avg(y) AS overall_mean, var_pop(y) AS spread FROM bases GROUP BY ALL
), levels AS (
    SELECT feature, fold, [level] AS boxed, count(*) AS n, avg(y) AS m, var_pop(y) AS v FROM bases GROUP BY ALL
), coded AS (
    SELECT row_id, feature, n * spread / nullif(n * spread + v, 0) AS trust,
           coalesce(trust * m + (1 - trust) * overall_mean, overall_mean) AS code
    FROM (SELECT *, [level] AS boxed, if(y IS NULL, -1, (row_id % 5 + 5) % 5) AS fold FROM cells)
    LEFT JOIN overall USING (feature, fold) LEFT JOIN levels USING (feature, fold, boxed)
)
SELECT row_id,
       max(code) FILTER (feature = 'item_identifier') AS item_code,
       max(code) FILTER (feature = 'item_type') AS item_type_code,
       max(code) FILTER (feature = 'outlet_identifier') AS outlet_code,
       max(code) FILTER (feature = 'outlet_size') AS outlet_size_code
FROM coded GROUP BY row_id
