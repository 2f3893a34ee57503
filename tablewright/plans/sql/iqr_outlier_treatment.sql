WITH cells AS (
    SELECT block_id, feature, x, quantile_cont(x, [0.25, 0.5, 0.75]) OVER (PARTITION BY feature) AS q
    FROM housing_blocks UNPIVOT (x FOR feature IN (ave_rooms, ave_bedrms, ave_occup, population)) WHERE isfinite(x)
)
SELECT block_id, feature, q[1] - 1.5 * (q[3] - q[1]) AS lower_fence, q[3] + 1.5 * (q[3] - q[1]) AS upper_fence,
       CASE WHEN x < lower_fence - 1e-9 THEN 'low' WHEN x > upper_fence + 1e-9 THEN 'high' ELSE 'inside' END AS side,
       if(side = 'high', q[2], x) AS treated
FROM cells
