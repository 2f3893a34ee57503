SELECT feature, category, count(*) FILTER (y IN (0, 1)) AS n_train, count(*) - n_train AS n_score,
       CASE WHEN n_score = 0 THEN 'train_only' WHEN n_train = 0 THEN 'score_only' ELSE 'both' END AS presence
FROM churn_accounts UNPIVOT (category FOR feature IN (COLUMNS('^var(19[1-9]|2[0-9]{2})$')))
GROUP BY feature, category
