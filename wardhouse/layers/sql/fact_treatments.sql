-- uses: layers/clean_records
SELECT
    treatment_id, encounter_id, patient_id, hospital_unit, diagnosis, procedure_name, procedure_date, cost, status,
    status = 'COMPLETED' AS is_billable
FROM kept_treatments
