WITH cells AS (
    SELECT row_id, CASE WHEN isfinite(item_outlet_sales) THEN item_outlet_sales END AS y, feature, level
    FROM outlet_sales
    UNPIVOT INCLUDE NULLS (level FOR feature IN (item_identifier, item_type, outlet_identifier, outlet_size))
), coded AS (
    SELECT row_id, feature, avg(y) OVER (PARTITION BY feature) AS overall,
           1 / (1 + exp((20 - count(y) OVER alike) / 10)) AS trust,
           coalesce(trust * avg(y) OVER alike + (1 - trust) * overall, overall) AS code
    FROM cells WINDOW alike AS (PARTITION BY feature, level)
)
SELECT row_id,
       max(code) FILTER (feature = 'item_identifier') AS item_code,
       max(code) FILTER (feature = 'item_type') AS item_type_code,
       max(code) FILTER (feature = 'outlet_identifier') AS outlet_code,
       max(code) FILTER (feature = 'outlet_size') AS outlet_size_code
FROM coded GROUP BY row_id
