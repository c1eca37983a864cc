-- uses: layers/clean_records
WITH visits AS (
    SELECT
        patient_id,
        count(*) AS encounters,
        count(DISTINCT doctor_id) AS doctors,
        min(encounter_timestamp) AS first_encounter,
        max(encounter_timestamp) AS last_encounter
    FROM kept_encounters
    GROUP BY patient_id
),
bills AS (
    SELECT patient_id, count(*) AS treatments, sum(finite_cost) FILTER (status = 'COMPLETED') AS billed
    FROM kept_treatments
    GROUP BY patient_id
),
diagnoses AS (
    SELECT patient_id, diagnosis AS main_diagnosis
    FROM kept_encounters
    WHERE diagnosis IS NOT NULL
    GROUP BY patient_id, diagnosis
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY count(*) DESC, diagnosis) = 1
)
SELECT
    patient_id,
    coalesce(encounters, 0) AS encounters,
    coalesce(doctors, 0) AS doctors,
    coalesce(treatments, 0) AS treatments,
    first_encounter,
    last_encounter,
    main_diagnosis,
    coalesce(billed, 0) AS billed
FROM kept_patients
LEFT JOIN visits USING (patient_id)
LEFT JOIN bills USING (patient_id)
LEFT JOIN diagnoses USING (patient_id)
