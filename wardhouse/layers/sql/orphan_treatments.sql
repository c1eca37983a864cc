-- uses: layers/clean_records
SELECT * FROM unique_treatments ANTI JOIN kept_encounters USING (encounter_id)
