-- uses: layers/clean_records
WITH p AS (
    SELECT *, (1 + ('0x' || sha256('demo:shift:' || patient_id)[:8])::BIGINT % 365)::INT AS shift FROM kept_patients
),
common AS (
    SELECT diagnosis FROM kept_encounters GROUP BY ALL HAVING count(DISTINCT patient_id) >= 5
)
SELECT
    sha256('demo:patient:' || p.patient_id) AS patient_key,
    sha256('demo:encounter:' || e.encounter_id) AS encounter_key,
    sha256('demo:treatment:' || t.treatment_id) AS treatment_key,
    p.gender,
    year(p.date_of_birth)::INT AS birth_year,
    e.encounter_timestamp::DATE - shift AS encounter_date,
    e.encounter_type,
    e.hospital_unit,
    common.diagnosis,
    e.status AS encounter_status,
    t.procedure_name,
    t.procedure_date - shift AS procedure_date,
    t.cost,
    t.status AS treatment_status
FROM kept_encounters e
JOIN p ON p.patient_id = e.patient_id
LEFT JOIN common ON common.diagnosis = e.diagnosis
LEFT JOIN kept_treatments t ON t.encounter_id = e.encounter_id
