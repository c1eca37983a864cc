-- uses: sources/delivered_records
SELECT 'patients' AS table_name, count(*) AS row_count FROM bronze_patients
UNION ALL
SELECT 'encounters', count(*) FROM bronze_encounters
UNION ALL
SELECT 'treatments', count(*) FROM bronze_treatments
