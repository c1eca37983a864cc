-- uses: layers/clean_records
WITH stays AS (
    SELECT encounter_id, patient_id, encounter_timestamp AS began
    FROM kept_encounters
    WHERE encounter_type = 'INPATIENT' AND encounter_timestamp IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'
)
SELECT
    s.encounter_id,
    s.patient_id,
    n.encounter_id AS next_encounter_id,
    date_diff('second', s.began, n.began) AS gap_seconds,
    coalesce(gap_seconds <= 30 * 86400, false) AS readmitted
FROM stays s
ASOF LEFT JOIN (SELECT patient_id, began, min(encounter_id) AS encounter_id FROM stays GROUP BY ALL) n
    ON s.patient_id = n.patient_id AND s.began < n.began
