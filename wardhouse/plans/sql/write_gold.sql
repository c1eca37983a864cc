-- uses: layers/clean_records
SELECT 'dim_patient' AS table_name, count(*) AS row_count FROM kept_patients
UNION ALL
SELECT 'dim_doctor', count(*) FROM (SELECT DISTINCT doctor_id FROM kept_encounters)
UNION ALL
SELECT 'dim_hospital_unit', count(*) FROM (SELECT DISTINCT hospital_unit FROM kept_encounters)
UNION ALL
SELECT 'dim_date', count(*) FROM (SELECT DISTINCT encounter_timestamp FROM kept_encounters)
UNION ALL
SELECT 'fact_encounters', count(*) FROM kept_encounters
UNION ALL
SELECT 'fact_treatments', count(*) FROM kept_treatments
UNION ALL
SELECT 'kpi_encounter_counts', count(*) FROM (SELECT DISTINCT hospital_unit, encounter_type FROM kept_encounters)
UNION ALL
SELECT 'kpi_treatment_costs', count(*)
FROM (SELECT DISTINCT procedure_name FROM kept_treatments WHERE status = 'COMPLETED')
UNION ALL
SELECT 'kpi_cancellation_rate', count(*) FROM (SELECT DISTINCT procedure_name FROM kept_treatments)
UNION ALL
SELECT 'kpi_revenue_loss', count(*)
FROM (SELECT DISTINCT procedure_name FROM kept_treatments WHERE status = 'CANCELLED')
