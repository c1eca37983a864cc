-- uses: layers/clean_records
SELECT * FROM kept_patients
