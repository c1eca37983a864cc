-- uses: layers/clean_records
SELECT encounter_type, count(*) AS total_encounters, count(*) / sum(count(*)) OVER () AS share
FROM kept_encounters
GROUP BY encounter_type
