WITH patients AS (
    SELECT patient_id, outcome, [pregnancies, glucose, blood_pressure, skin_thickness, insulin, bmi, pedigree, age] AS v
    FROM patient_screenings WHERE outcome IN (0, 1) AND isfinite(COLUMNS(* EXCLUDE (patient_id, outcome)))
), rarer AS (
    SELECT if(2 * sum(outcome) <= count(*), 1, 0) AS outcome FROM patients
), minority AS (
    SELECT * FROM patients JOIN rarer USING (outcome)
), majority AS (
    SELECT own.patient_id, own.outcome, list_avg(min(list_distance(own.v, other.v), 3)) AS mean_distance
    FROM patients own JOIN minority other ON own.outcome <> other.outcome GROUP BY ALL
)
SELECT * FROM majority
QUALIFY row_number() OVER (ORDER BY round(mean_distance, 9), patient_id) <= (SELECT count(*) FROM minority)
UNION ALL
SELECT patient_id, outcome, NULL FROM minority
