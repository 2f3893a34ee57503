WITH cells AS (
    SELECT feature, x FROM housing_blocks UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE block_id))) WHERE isfinite(x)
), ranges AS (
    SELECT feature, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM cells GROUP BY feature
), counts AS (
    SELECT feature, least(19, floor(20 * (x - lo) / (hi - lo) + 1e-9)) AS bin, count(*) AS n
    FROM cells JOIN ranges USING (feature) GROUP BY ALL
)
SELECT feature, CAST(bin AS INTEGER) AS bin, lo + bin * (hi - lo) / 20 AS bin_start,
       lo + (bin + 1) * (hi - lo) / 20 AS bin_end, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(20)) AS bin FROM ranges) LEFT JOIN counts USING (feature, bin)
