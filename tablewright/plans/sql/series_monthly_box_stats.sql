WITH observations AS (
    SELECT series_id, try_cast(ds AS DATE) AS ds, ln(arg_max(y, reading_id)) AS seen FROM daily_series
    WHERE isfinite(y) AND y > 0 AND strftime(try_cast(ds AS DATE), '%Y-%m-%d') = ds GROUP BY 1, 2
), calendar AS (
    SELECT series_id, CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds
    FROM observations GROUP BY series_id
), days AS (
    SELECT c.series_id, c.ds, a.seen + (b.seen - a.seen) * (c.ds - a.ds) / greatest(b.ds - a.ds, 1) AS log_y
    FROM calendar c
    ASOF JOIN observations a ON c.series_id = a.series_id AND c.ds >= a.ds
    ASOF JOIN observations b ON c.series_id = b.series_id AND c.ds <= b.ds
), boxed AS (
    SELECT series_id, CAST(month(ds) AS INTEGER) AS month_no, log_y,
           quantile_cont(log_y, [0.25, 0.5, 0.75]) OVER (PARTITION BY series_id, month(ds)) AS q
    FROM days
), fenced AS (
    SELECT *, log_y BETWEEN q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AND q[3] + 1.5 * (q[3] - q[1]) + 1e-9 AS inside FROM boxed
)
SELECT series_id, month_no, count(*) AS n_days, least(min(log_y) FILTER (inside), q[1]) AS whisker_low,
       q[1] AS q25, q[2] AS median, q[3] AS q75, greatest(max(log_y) FILTER (inside), q[3]) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outside
FROM fenced GROUP BY series_id, month_no, q
