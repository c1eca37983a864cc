-- uses: layers/clean_records
SELECT * FROM unique_encounters ANTI JOIN kept_patients USING (patient_id)
