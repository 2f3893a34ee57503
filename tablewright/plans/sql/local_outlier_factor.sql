WITH recipes AS (
    SELECT mix_id, [cement, blast_furnace_slag, fly_ash, water, superplasticizer, coarse_aggregate, fine_aggregate] AS v
    FROM concrete_mixes WHERE isfinite(COLUMNS(* EXCLUDE (mix_id, age, compressive_strength)))
), pairs AS (
    SELECT own.mix_id, other.mix_id AS neighbor_id, list_distance(own.v, other.v) AS distance
    FROM recipes own JOIN recipes other ON own.mix_id <> other.mix_id
    QUALIFY row_number() OVER (PARTITION BY own.mix_id ORDER BY round(distance ** 2, 6), other.mix_id) <= 20
), radii AS (
    SELECT mix_id, arg_max(distance, (round(distance ** 2, 6), neighbor_id)) AS k_distance FROM pairs GROUP BY mix_id
), densities AS (
    SELECT pairs.mix_id, 1 / (avg(greatest(distance, k_distance)) + 1e-10) AS density
    FROM pairs JOIN radii ON radii.mix_id = neighbor_id GROUP BY pairs.mix_id
), around AS (
    SELECT pairs.mix_id, avg(density) AS surrounding
    FROM pairs JOIN densities ON densities.mix_id = neighbor_id GROUP BY pairs.mix_id
)
SELECT mix_id, k_distance, density, surrounding / density AS factor, factor > 1.5 AS is_outlier
FROM radii JOIN densities USING (mix_id) JOIN around USING (mix_id)
