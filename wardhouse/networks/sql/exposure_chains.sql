-- uses: layers/clean_records
WITH RECURSIVE visits AS (
    SELECT patient_id, doctor_id, encounter_timestamp::DATE AS day, diagnosis
    FROM kept_encounters
    WHERE encounter_timestamp IS NOT NULL AND doctor_id IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'
),
walks (doctor_id, day, steps) AS (
    SELECT doctor_id, day, 0 FROM visits WHERE diagnosis = 'COVID-19'
    UNION
    SELECT later.doctor_id, later.day, steps + 1
    FROM (SELECT DISTINCT patient_id, day, steps FROM walks JOIN visits USING (doctor_id, day)) exposed
    JOIN visits later ON later.patient_id = exposed.patient_id AND later.day - exposed.day BETWEEN 1 AND 14
)
SELECT patient_id, min(steps) AS distance, arg_min(day, (steps, day)) AS exposed_on
FROM walks JOIN visits USING (doctor_id, day)
GROUP BY patient_id
