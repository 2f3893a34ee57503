WITH cells AS (
    SELECT column_name, cell, column_name IN ('age', 'fee', 'photo_amt', 'adoption_speed') AS is_number,
           CASE WHEN is_number THEN try_cast(cell AS DOUBLE) END AS x
    FROM (SELECT COLUMNS(* EXCLUDE pet_id)::VARCHAR FROM pet_listings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), commonest AS (
    SELECT column_name, cell AS top_value, count(*) AS top_count FROM cells WHERE cell IS NOT NULL
    GROUP BY column_name, cell, x
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, x, cell) = 1
)
SELECT column_name, if(is_number, 'numeric', 'text') AS kind, count(*) - count(cell) AS n_null,
       (count(*) - count(cell)) / count(*) AS null_share, count(DISTINCT cell) AS n_distinct,
       top_value, coalesce(top_count, 0) AS top_count, CASE WHEN is_number THEN count(*) FILTER (x = 0) END AS n_zero,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, stddev_samp(x) AS std
FROM cells LEFT JOIN commonest USING (column_name)
GROUP BY column_name, is_number, top_value, commonest.top_count
