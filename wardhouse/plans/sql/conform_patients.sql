-- uses: layers/clean_records
SELECT * FROM typed_patients
