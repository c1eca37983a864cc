-- The extracts typed, then with one row per id, then without orphans.
typed_patients AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date_of_birth, '\d{4}-\d\d-\d\d') AND date_of_birth >= '0001'
            THEN try_cast(date_of_birth AS DATE) END AS date_of_birth,
        CASE WHEN regexp_full_match(registration_date, '\d{4}-\d\d-\d\d') AND registration_date >= '0001'
            THEN try_cast(registration_date AS DATE) END AS registration_date
    )
    FROM patients
),
typed_encounters AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(encounter_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND encounter_timestamp >= '0001'
            THEN try_strptime(encounter_timestamp, '%Y-%m-%d %H:%M:%S') END AS encounter_timestamp
    )
    FROM encounters
),
unique_patients AS (
    SELECT * FROM typed_patients
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id
        ORDER BY first_name, last_name, gender, date_of_birth, email, phone_number, insurance_type, registration_date
    ) = 1
),
unique_encounters AS (
    SELECT * FROM typed_encounters
    WHERE encounter_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY encounter_id
        ORDER BY patient_id, encounter_timestamp, encounter_type, diagnosis, doctor_id, hospital_unit, status
    ) = 1
),
unique_treatments AS (
    SELECT * FROM treatments
    WHERE treatment_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY treatment_id ORDER BY encounter_id, procedure_name, procedure_date, cost, status
    ) = 1
),
kept_patients AS (
    SELECT * REPLACE (coalesce(gender, 'UNKNOWN') AS gender, coalesce(insurance_type, 'UNKNOWN') AS insurance_type)
    FROM unique_patients
),
kept_encounters AS (
    SELECT * FROM unique_encounters SEMI JOIN kept_patients USING (patient_id)
),
kept_treatments AS (
    SELECT
        t.*,
        CASE WHEN isfinite(t.cost) THEN t.cost END AS finite_cost,
        e.* EXCLUDE (encounter_id, status),
        e.status AS encounter_status
    FROM unique_treatments t JOIN kept_encounters e ON t.encounter_id = e.encounter_id
)
