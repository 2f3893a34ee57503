WITH patients AS (
    SELECT patient_id, outcome, [pregnancies, glucose, blood_pressure, skin_thickness, insulin, bmi, pedigree, age] AS v
    FROM patient_screenings WHERE outcome IN (0, 1) AND isfinite(COLUMNS(* EXCLUDE (patient_id, outcome)))
), cells AS (
    SELECT patient_id, outcome, patient_id % 5 = 0 AS held_out, unnest(v) AS x, unnest(range(8)) AS slot FROM patients
), overall AS (
    SELECT var_pop(x) AS spread FROM cells WHERE NOT held_out GROUP BY slot
), classes AS (
    SELECT outcome AS class, slot, count(*) AS n, avg(x) AS mean,
           var_pop(x) + 1e-9 * (SELECT max(spread) FROM overall) AS spread
    FROM cells WHERE NOT held_out GROUP BY outcome, slot
), odds AS (
    SELECT patient_id, outcome,
           sum((2 * class - 1) * (ln(n) / 8 - ln(spread) / 2 - (x - mean) ** 2 / spread / 2)) AS log_odds
    FROM cells JOIN classes USING (slot) WHERE held_out GROUP BY ALL HAVING count(DISTINCT class) = 2
)
SELECT patient_id, outcome AS actual, 1 / (1 + exp(-greatest(log_odds, -700))) AS probability,
       CAST(probability > 0.5 AS INTEGER) AS predicted
FROM odds
