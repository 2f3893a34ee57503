WITH cells AS (
    SELECT account_id, y, feature, level
    FROM churn_accounts UNPIVOT INCLUDE NULLS (level FOR feature IN (COLUMNS('^var(19[1-9]|2[0-9]{2})$')))
), levels AS (
    SELECT feature, level FROM cells WHERE y IN (0, 1) AND level IS NOT NULL GROUP BY feature, level
    QUALIFY count(*) OVER (PARTITION BY feature) <> 2 OR level = max(level) OVER (PARTITION BY feature)
), indicators AS (
    SELECT *, CAST(row_number() OVER (ORDER BY feature, level) - 1 AS INTEGER) AS number FROM levels
)
SELECT account_id, (SELECT CAST(count(*) AS INTEGER) FROM indicators) AS width,
       coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), []) AS active
FROM cells LEFT JOIN indicators USING (feature, level) GROUP BY account_id
