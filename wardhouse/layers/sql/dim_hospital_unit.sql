-- uses: layers/clean_records
SELECT DISTINCT hospital_unit FROM kept_encounters
