WITH cells AS (
    SELECT pet_id, adoption_speed, feature, x
    FROM pet_listings UNPIVOT INCLUDE NULLS (x FOR feature IN (age, fee, photo_amt))
), ranges AS (
    SELECT feature, min(x) AS lo, max(x) AS hi, quantile_cont(x, [0.2, 0.4, 0.6, 0.8]) AS quantiles
    FROM cells WHERE adoption_speed IS NOT NULL AND x IS NOT NULL GROUP BY feature
), edges AS (
    SELECT feature, lo, hi, list_distinct([round(lo + step * (hi - lo) / 5, 6) FOR step IN range(1, 5)]) AS by_width,
           list_distinct([round(edge, 6) FOR edge IN quantiles]) AS by_count
    FROM ranges
)
SELECT pet_id, cells.feature,
       CAST(len([edge FOR edge IN by_width IF edge > lo AND edge < hi AND edge <= x]) AS INTEGER) AS uniform_bin,
       CAST(len([edge FOR edge IN by_count IF edge > lo AND edge < hi AND edge <= x]) AS INTEGER) AS quantile_bin
FROM cells LEFT JOIN edges ON cells.feature = edges.feature AND x IS NOT NULL
