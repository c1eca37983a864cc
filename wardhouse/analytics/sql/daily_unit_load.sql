-- uses: layers/clean_records
WITH visits AS (
    SELECT hospital_unit, patient_id, encounter_timestamp::DATE AS day
    FROM kept_encounters
    WHERE encounter_timestamp IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'
)
SELECT
    d.hospital_unit,
    d.day AS encounter_date,
    count(*) FILTER (v.day = d.day) AS encounters,
    count(*) AS encounters_7d,
    count(DISTINCT patient_id) AS patients_7d
FROM (SELECT DISTINCT hospital_unit, day FROM visits) d
JOIN visits v ON v.hospital_unit IS NOT DISTINCT FROM d.hospital_unit AND v.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL
