-- uses: layers/clean_records
WITH emergencies AS (
    SELECT encounter_id, patient_id, encounter_timestamp::DATE AS day
    FROM kept_encounters
    WHERE encounter_type = 'EMERGENCY' AND status IS DISTINCT FROM 'CANCELLED'
)
SELECT
    treatment_id,
    s.patient_id,
    count(v.encounter_id) AS emergency_visits,
    min(v.day - s.procedure_date)::INT AS days_to_first
FROM kept_treatments s
LEFT JOIN emergencies v
    ON v.patient_id = s.patient_id AND v.encounter_id <> s.encounter_id AND v.day - s.procedure_date BETWEEN 1 AND 30
WHERE procedure_name = 'SURGERY' AND status = 'COMPLETED' AND procedure_date IS NOT NULL
GROUP BY ALL
