SELECT feature, category, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) AS place
FROM churn_accounts UNPIVOT (category FOR feature IN (COLUMNS('^var(19[1-9]|2[0-9]{2})$')))
GROUP BY feature, category
