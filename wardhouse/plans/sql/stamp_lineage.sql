-- uses: sources/delivered_records
SELECT 'patients' AS dataset, patient_id::VARCHAR AS record_id, lineage.* FROM scanned_patients
UNION ALL
SELECT 'encounters', encounter_id, lineage.* FROM scanned_encounters
UNION ALL
SELECT 'treatments', treatment_id, lineage.* FROM scanned_treatments
