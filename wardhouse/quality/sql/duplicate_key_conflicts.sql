SELECT
    'patients' AS table_name,
    patient_id::VARCHAR AS record_id,
    count(*) AS row_count,
    count(DISTINCT patients) AS distinct_rows,
    concat_ws(
        ',',
        if(count(DISTINCT [first_name]) > 1, 'first_name', NULL),
        if(count(DISTINCT [last_name]) > 1, 'last_name', NULL),
        if(count(DISTINCT [gender]) > 1, 'gender', NULL),
        if(count(DISTINCT [date_of_birth]) > 1, 'date_of_birth', NULL),
        if(count(DISTINCT [email]) > 1, 'email', NULL),
        if(count(DISTINCT [phone_number]) > 1, 'phone_number', NULL),
        if(count(DISTINCT [insurance_type]) > 1, 'insurance_type', NULL),
        if(count(DISTINCT [registration_date]) > 1, 'registration_date', NULL)
    ) AS differing_columns
FROM patients GROUP BY patient_id HAVING count(patient_id) > 1
UNION ALL
SELECT
    'encounters',
    encounter_id,
    count(*),
    count(DISTINCT encounters),
    concat_ws(
        ',',
        if(count(DISTINCT [patient_id]) > 1, 'patient_id', NULL),
        if(count(DISTINCT [encounter_timestamp]) > 1, 'encounter_timestamp', NULL),
        if(count(DISTINCT [encounter_type]) > 1, 'encounter_type', NULL),
        if(count(DISTINCT [diagnosis]) > 1, 'diagnosis', NULL),
        if(count(DISTINCT [doctor_id]) > 1, 'doctor_id', NULL),
        if(count(DISTINCT [hospital_unit]) > 1, 'hospital_unit', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL)
    )
FROM encounters GROUP BY encounter_id HAVING count(encounter_id) > 1
UNION ALL
SELECT
    'treatments',
    treatment_id,
    count(*),
    count(DISTINCT treatments),
    concat_ws(
        ',',
        if(count(DISTINCT [encounter_id]) > 1, 'encounter_id', NULL),
        if(count(DISTINCT [procedure_name]) > 1, 'procedure_name', NULL),
        if(count(DISTINCT [procedure_date]) > 1, 'procedure_date', NULL),
        if(count(DISTINCT [cost]) > 1, 'cost', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL)
    )
FROM treatments GROUP BY treatment_id HAVING count(treatment_id) > 1
