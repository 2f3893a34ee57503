WITH observations AS (
    SELECT series_id, try_cast(ds AS DATE) AS ds, ln(arg_max(y, reading_id)) AS seen FROM daily_series
    WHERE isfinite(y) AND y > 0 AND strftime(try_cast(ds AS DATE), '%Y-%m-%d') = ds GROUP BY 1, 2
), calendar AS (
    SELECT series_id, max(ds) AS last_day,
           CAST(unnest(generate_series(min(ds), max(ds) + 365, INTERVAL 1 DAY)) AS DATE) AS ds
    FROM observations GROUP BY series_id
), marked AS (
    SELECT series_id, c.ds, c.ds > last_day AS is_future, coalesce(bool_or(e.ds = c.ds), false) AS is_event_day,
           list_sort(list_distinct(list(holiday))) AS holidays, 2 * pi() * (c.ds - DATE '1970-01-01') / 365 AS angle
    FROM calendar c LEFT JOIN holiday_events e ON c.ds BETWEEN e.ds + lower_window AND e.ds + upper_window
    GROUP BY series_id, c.ds, last_day
)
SELECT * EXCLUDE angle, sin(angle) AS sin1, cos(angle) AS cos1, sin(2 * angle) AS sin2, cos(2 * angle) AS cos2
FROM marked
