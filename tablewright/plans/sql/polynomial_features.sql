WITH blocks AS (
    SELECT block_id, [med_inc, house_age, ave_rooms, ave_bedrms, population, ave_occup, latitude, longitude] AS x
    FROM housing_blocks WHERE isfinite(COLUMNS(* EXCLUDE (block_id, med_house_val)))
)
SELECT block_id, [1.0::DOUBLE] || x || flatten([[x[i] * x[j] FOR j IN range(i, 9)] FOR i IN range(1, 9)]) AS terms
FROM blocks
