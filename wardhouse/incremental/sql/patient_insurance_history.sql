-- uses: layers/clean_records
-- uses: sources/feed_messages
WITH timeline AS (
    SELECT patient_id, insurance_type, NULL::TIMESTAMP AS valid_from FROM kept_patients
    UNION ALL
    SELECT patient_id, coalesce(insurance_type, 'UNKNOWN'), changed_at
    FROM patient_messages
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patient_id, changed_at ORDER BY update_id DESC) = 1
),
starts AS (
    SELECT * FROM timeline
    QUALIFY insurance_type IS DISTINCT FROM
        lag(insurance_type) OVER (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    patient_id,
    (row_number() OVER history)::INT AS version_no,
    insurance_type,
    valid_from,
    lead(valid_from) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY patient_id ORDER BY valid_from NULLS FIRST)
