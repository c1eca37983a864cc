-- uses: layers/clean_records
SELECT encounter_id, treatment_id, procedure_name, procedure_date, cost, status, status = 'COMPLETED' AS is_billable
FROM kept_treatments
