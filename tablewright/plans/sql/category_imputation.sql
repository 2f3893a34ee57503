WITH modes AS (
    SELECT feature, level
    FROM outlet_sales UNPIVOT (level FOR feature IN (item_fat_content, item_type, outlet_size, outlet_type))
    WHERE isfinite(item_outlet_sales) GROUP BY feature, level
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, level) = 1
    UNION ALL VALUES ('item_identifier', 'missing'), ('outlet_identifier', 'missing')
), cells AS (
    SELECT row_id, feature, cell, coalesce(cell, level) AS filled
    FROM outlet_sales UNPIVOT INCLUDE NULLS (
        cell FOR feature IN (item_identifier, item_fat_content, item_type, outlet_identifier, outlet_size, outlet_type)
    ) LEFT JOIN modes USING (feature)
)
SELECT row_id,
       max(filled) FILTER (feature = 'item_identifier') AS item_identifier,
       max(filled) FILTER (feature = 'item_fat_content') AS item_fat_content,
       max(filled) FILTER (feature = 'item_type') AS item_type,
       max(filled) FILTER (feature = 'outlet_identifier') AS outlet_identifier,
       max(filled) FILTER (feature = 'outlet_size') AS outlet_size,
       max(filled) FILTER (feature = 'outlet_type') AS outlet_type,
       CAST(count(filled) - count(cell) AS INTEGER) AS n_filled
FROM cells GROUP BY row_id
