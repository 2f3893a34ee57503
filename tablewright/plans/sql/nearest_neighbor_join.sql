WITH recipes AS (
    SELECT mix_id, [cement, blast_furnace_slag, fly_ash, water, superplasticizer, coarse_aggregate, fine_aggregate] AS v
    FROM concrete_mixes WHERE isfinite(COLUMNS(* EXCLUDE (mix_id, age, compressive_strength)))
), pairs AS (
    SELECT own.mix_id, other.mix_id AS neighbor_id, list_distance(own.v, other.v) AS euclidean,
           list_sum([abs(pair[1] - pair[2]) FOR pair IN list_zip(own.v, other.v)]) AS manhattan
    FROM recipes own JOIN recipes other ON own.mix_id <> other.mix_id
), nearest AS (
    SELECT metric, mix_id, neighbor_id, distance, row_number() OVER (
               PARTITION BY metric, mix_id
               ORDER BY round(if(metric = 'euclidean', distance * distance, distance), 6), neighbor_id
           ) AS place
    FROM pairs UNPIVOT (distance FOR metric IN (euclidean, manhattan)) QUALIFY place <= 7
), votes AS (
    SELECT *, if(min(distance) OVER (PARTITION BY metric, mix_id) = 0,
                 if(distance = 0, 1, 0), 1 / nullif(distance, 0)) AS vote
    FROM nearest
)
SELECT metric, mix_id, CAST(place AS INTEGER) AS place, neighbor_id, distance,
       vote / sum(vote) OVER (PARTITION BY metric, mix_id) AS weight
FROM votes
