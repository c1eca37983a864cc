-- uses: layers/clean_records
SELECT * REPLACE (coalesce(gender, 'UNKNOWN') AS gender, coalesce(insurance_type, 'UNKNOWN') AS insurance_type)
FROM typed_patients
