-- uses: layers/clean_records
-- uses: sources/feed_messages
WITH latest AS (
    SELECT encounter_id, patient_id, encounter_timestamp
    FROM encounter_messages
    WHERE encounter_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT
    e.*,
    CASE WHEN u.update_id IS NULL THEN p.insurance_type ELSE coalesce(u.insurance_type, 'UNKNOWN') END
        AS insurance_type,
    CASE WHEN u.update_id IS NOT NULL THEN 'update' WHEN p.patient_id IS NOT NULL THEN 'extract' ELSE 'none' END
        AS origin
FROM latest e
LEFT JOIN patient_messages u ON u.patient_id = e.patient_id AND u.changed_at <= e.encounter_timestamp
LEFT JOIN kept_patients p ON p.patient_id = e.patient_id
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY u.changed_at DESC, u.update_id DESC) = 1
