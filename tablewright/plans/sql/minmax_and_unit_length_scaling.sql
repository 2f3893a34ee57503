WITH cells AS (
    SELECT account_id, coalesce(y IN (0, 1), false) AS trains, feature, CASE WHEN isfinite(value) THEN value END AS value
    FROM (SELECT account_id, y, COLUMNS('^var([0-9]{1,2}|1[0-8][0-9]|190)$') FROM churn_accounts)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS('^var')))
), learned AS (
    SELECT feature, avg(value) AS mean, min(value) AS low, max(value) AS high
    FROM cells WHERE trains GROUP BY feature HAVING 10 * count(value) >= 7 * count(*)
), filled AS (
    SELECT account_id, feature, coalesce(value, mean) AS value, low, high FROM cells JOIN learned USING (feature)
)
SELECT account_id, feature, (value - low) / coalesce(nullif(high - low, 0), 1) AS minmax,
    coalesce(value / nullif(sqrt(sum(value * value) OVER (PARTITION BY account_id)), 0), 0) AS unit
FROM filled
