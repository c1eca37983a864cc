-- uses: layers/clean_records
SELECT hospital_unit, encounter_type, count(*) AS total_encounters FROM kept_encounters GROUP BY ALL
