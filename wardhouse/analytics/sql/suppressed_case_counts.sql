-- uses: layers/clean_records
SELECT
    year(encounter_timestamp)::INT AS encounter_year,
    diagnosis,
    gender,
    (year(date_of_birth) // 10 * 10)::INT AS birth_decade,
    count(DISTINCT patient_id) AS patients,
    count(*) AS encounters
FROM kept_encounters JOIN kept_patients USING (patient_id)
WHERE status = 'COMPLETED' AND encounter_timestamp IS NOT NULL AND diagnosis IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT patient_id) >= 5
