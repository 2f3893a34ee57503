WITH cells AS (
    SELECT feature, CASE WHEN isfinite(cell) THEN cell END AS x
    FROM (SELECT DISTINCT * FROM weather_days) UNPIVOT INCLUDE NULLS (
        cell FOR feature IN (COLUMNS('temp|rainfall|evaporation|sunshine|speed|humidity|pressure|cloud'))
    )
), centred AS (
    SELECT *, x - avg(x) OVER (PARTITION BY feature) AS d FROM cells
)
SELECT feature,
       count(x) AS n, coalesce(sum(x), 0) AS total, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, median(x) AS median, quantile_cont(x, 0.75) AS q75, max(x) AS max_value,
       CASE WHEN min(x) < max(x) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skew,
       CASE WHEN n > 2 THEN skew * sqrt(n * (n - 1)) / (n - 2) END AS skew_adjusted
FROM centred GROUP BY feature
