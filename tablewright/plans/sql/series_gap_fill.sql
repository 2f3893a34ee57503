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
), starts AS (
    SELECT series_id, list_min(max(ds, 365)) AS first_held_out FROM observations GROUP BY series_id
)
SELECT series_id, ds, seen IS NOT NULL AS observed, log_y, ds >= first_held_out AS is_holdout
FROM days JOIN starts USING (series_id) LEFT JOIN observations USING (series_id, ds)
