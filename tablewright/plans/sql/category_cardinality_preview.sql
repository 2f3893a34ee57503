WITH levels AS (
    SELECT feature, category, min(account_id) AS first_id
    FROM churn_accounts UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS('^var(19[1-9]|2[0-9]{2})$')))
    GROUP BY feature, category
)
SELECT feature, count(category) AS n_distinct,
       coalesce(list(category ORDER BY first_id) FILTER (category IS NOT NULL), [])[1:5] AS first_levels,
       if(count(category) < 5, 'small', 'large') AS size_class
FROM levels GROUP BY feature
