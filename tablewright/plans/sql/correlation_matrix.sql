WITH cells AS (
    SELECT account_id, CAST(feature[4:] AS INTEGER) AS number, x
    FROM churn_accounts UNPIVOT (x FOR feature IN (COLUMNS('^var([0-9]{1,2}|1[0-8][0-9]|190)$'))) WHERE isfinite(x)
), found AS (
    SELECT one.number AS a, other.number AS b, count(*) AS n,
           CASE WHEN min(one.x) < max(one.x) AND min(other.x) < max(other.x) THEN corr(one.x, other.x) END AS r
    FROM cells one JOIN cells other ON one.account_id = other.account_id AND one.number < other.number GROUP BY ALL
)
SELECT 'var' || a AS feature_a, 'var' || b AS feature_b, coalesce(n, 0) AS n, r, abs(r) AS abs_r
FROM (SELECT a, unnest(range(a + 1, 191)) AS b FROM range(1, 191) AS numbers(a)) LEFT JOIN found USING (a, b)
