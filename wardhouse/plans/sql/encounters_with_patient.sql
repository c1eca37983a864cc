-- uses: layers/clean_records
SELECT * FROM typed_encounters SEMI JOIN patients USING (patient_id)
