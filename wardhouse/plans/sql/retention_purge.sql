-- uses: layers/clean_records
WITH dates AS (
    SELECT patient_id, registration_date AS day FROM typed_patients
    UNION ALL SELECT patient_id, encounter_timestamp::DATE FROM typed_encounters
    UNION ALL SELECT patient_id, procedure_date FROM treatments JOIN encounters USING (encounter_id)
),
expired AS (
    SELECT patient_id FROM dates WHERE patient_id IS NOT NULL GROUP BY ALL HAVING max(day) < DATE '2025-04-01'
),
clean AS (
    SELECT 'patients' AS dataset, patient_id, NULL AS encounter_id FROM kept_patients
    UNION ALL SELECT 'encounters', patient_id, encounter_id FROM kept_encounters
    UNION ALL SELECT 'treatments', patient_id, encounter_id FROM kept_treatments
),
stored AS (
    SELECT 'bronze' AS layer, 'patients' AS dataset, patient_id, NULL AS encounter_id FROM patients
    UNION ALL SELECT 'bronze', 'encounters', patient_id, encounter_id FROM encounters
    UNION ALL SELECT 'bronze', 'treatments', NULL, encounter_id FROM treatments
    UNION ALL SELECT 'silver', * FROM clean
    UNION ALL SELECT 'gold', * FROM clean
),
judged AS (
    SELECT layer, dataset, coalesce(
        patient_id IN (FROM expired)
        OR encounter_id IN (SELECT encounter_id FROM encounters SEMI JOIN expired USING (patient_id)),
        false
    ) AS is_erased
    FROM stored
)
SELECT
    layer,
    dataset,
    count(is_erased) AS rows_before,
    count(*) FILTER (is_erased) AS rows_erased,
    count(*) FILTER (NOT is_erased) AS rows_after
FROM (
    SELECT *
    FROM unnest(['bronze', 'silver', 'gold']) l(layer), unnest(['patients', 'encounters', 'treatments']) d(dataset)
)
LEFT JOIN judged USING (layer, dataset)
GROUP BY ALL
