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
), trended AS (
    SELECT *, CASE WHEN count(*) OVER around = 7 THEN avg(log_y) OVER around END AS trend, dayofweek(ds) AS weekday
    FROM days WINDOW around AS (PARTITION BY series_id ORDER BY ds ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(*) OVER (PARTITION BY series_id) >= 14
), effects AS (
    SELECT series_id, weekday, avg(log_y - trend) - avg(avg(log_y - trend)) OVER (PARTITION BY series_id) AS seasonal
    FROM trended GROUP BY series_id, weekday
), parts AS (
    SELECT series_id, ds, log_y, trend, seasonal, log_y - trend - seasonal AS residual
    FROM trended JOIN effects USING (series_id, weekday)
), flagged AS (
    SELECT series_id, ds, log_y,
           CASE WHEN count(residual) OVER earlier = 7 AND stddev_pop(residual) OVER earlier > 1e-6
                THEN (residual - avg(residual) OVER earlier) / stddev_pop(residual) OVER earlier END AS z,
           coalesce(abs(z) > 3, false) AND ds NOT IN (SELECT ds FROM holiday_events) AS is_outlier
    FROM parts WINDOW earlier AS (PARTITION BY series_id ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
), sound AS (
    SELECT * FROM flagged WHERE NOT is_outlier
)
SELECT f.*, a.log_y + (b.log_y - a.log_y) * (f.ds - a.ds) / greatest(b.ds - a.ds, 1) AS repaired
FROM flagged f
ASOF JOIN sound a ON f.series_id = a.series_id AND f.ds >= a.ds
ASOF JOIN sound b ON f.series_id = b.series_id AND f.ds <= b.ds
