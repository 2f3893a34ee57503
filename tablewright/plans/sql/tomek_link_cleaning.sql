WITH patients AS (
    SELECT patient_id, outcome, [pregnancies, glucose, blood_pressure, skin_thickness, insulin, bmi, pedigree, age] AS v
    FROM patient_screenings WHERE outcome IN (0, 1) AND isfinite(COLUMNS(* EXCLUDE (patient_id, outcome)))
), rarer AS (
    SELECT if(2 * sum(outcome) <= count(*), 1, 0) AS outcome FROM patients
), nearest AS (
    SELECT own.patient_id, own.outcome,
           min({'score': round(list_distance(own.v, other.v) ** 2, 6), 'id': other.patient_id}).id AS nearest_id
    FROM patients own LEFT JOIN patients other ON own.patient_id <> other.patient_id GROUP BY ALL
)
SELECT own.*, coalesce(other.nearest_id = own.patient_id AND other.outcome <> own.outcome, false) AS in_link,
       NOT in_link OR own.outcome = (SELECT outcome FROM rarer) AS kept
FROM nearest own LEFT JOIN nearest other ON own.nearest_id = other.patient_id
