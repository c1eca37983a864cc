-- uses: layers/clean_records
SELECT
    hospital_unit,
    count(*) AS total_encounters,
    count(DISTINCT patient_id) AS patients,
    count(DISTINCT doctor_id) AS doctors,
    total_encounters / nullif(doctors, 0) AS encounters_per_doctor
FROM kept_encounters
GROUP BY hospital_unit
