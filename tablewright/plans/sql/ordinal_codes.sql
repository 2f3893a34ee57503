WITH cells AS (
    SELECT row_id, isfinite(item_outlet_sales) AS trains, feature, level
    FROM outlet_sales UNPIVOT INCLUDE NULLS (level FOR feature IN (item_identifier, item_type))
), by_level AS (
    SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY level) - 1 AS sorted_code
    FROM cells WHERE trains AND level IS NOT NULL GROUP BY feature, level
), by_appearance AS (
    SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY min(row_id)) - 1 AS first_code
    FROM cells WHERE level IS NOT NULL GROUP BY feature, level
)
SELECT row_id,
       coalesce(max(sorted_code) FILTER (feature = 'item_identifier'), -1) AS item_sorted,
       coalesce(max(sorted_code) FILTER (feature = 'item_type'), -1) AS type_sorted,
       coalesce(max(first_code) FILTER (feature = 'item_identifier'), -1) AS item_first,
       coalesce(max(first_code) FILTER (feature = 'item_type'), -1) AS type_first
FROM cells LEFT JOIN by_level USING (feature, level) LEFT JOIN by_appearance USING (feature, level) GROUP BY row_id
