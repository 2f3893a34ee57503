WITH cells AS (
    SELECT account_id, is_training, feature, CAST(feature[4:] AS INTEGER) <= 190 AS is_number,
           cell IS NULL OR (is_number AND cell IN ('nan', '-nan', 'inf', '-inf')) AS missing
    FROM (SELECT account_id, coalesce(y IN (0, 1), false) AS is_training, COLUMNS('^var')::VARCHAR FROM churn_accounts)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS('^var')))
), kept AS (
    SELECT feature FROM cells WHERE is_training GROUP BY feature HAVING count(*) FILTER (missing) / count(*) <= 0.3
)
SELECT account_id, is_training, CAST(count(*) FILTER (is_number) AS INTEGER) AS n_numeric,
       CAST(count(*) FILTER (NOT is_number) AS INTEGER) AS n_text,
       CAST(count(*) FILTER (missing) AS INTEGER) AS n_missing, n_missing = 0 AS is_complete
FROM cells JOIN kept USING (feature) GROUP BY account_id, is_training HAVING NOT is_training OR n_missing <= 10
