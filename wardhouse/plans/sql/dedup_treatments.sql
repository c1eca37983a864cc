-- uses: layers/clean_records
SELECT * FROM unique_treatments
