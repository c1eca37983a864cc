-- uses: sources/delivered_records
WITH records (delivery_date, dataset, file_name, no_key, no_date) AS (
    SELECT ingestion_date, 'patients', source_file, patient_id IS NULL, registration_date IS NULL
    FROM bronze_patients
    UNION ALL
    SELECT ingestion_date, 'encounters', source_file, encounter_id IS NULL, encounter_timestamp IS NULL
    FROM bronze_encounters
    UNION ALL
    SELECT ingestion_date, 'treatments', source_file, treatment_id IS NULL, procedure_date IS NULL
    FROM bronze_treatments
)
SELECT
    delivery_date,
    dataset,
    file_name,
    count(*) AS records,
    count(*) FILTER (no_key) AS null_keys,
    count(*) FILTER (no_date) AS undated
FROM records
GROUP BY ALL
