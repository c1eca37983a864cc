-- uses: layers/clean_records
SELECT 'patients' AS table_name, count(*) AS row_count FROM kept_patients
UNION ALL
SELECT 'encounters', count(*) FROM kept_encounters
UNION ALL
SELECT 'treatments', count(*) FROM kept_treatments
