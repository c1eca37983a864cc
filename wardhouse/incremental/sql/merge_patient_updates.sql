-- uses: layers/clean_records
-- uses: sources/feed_messages
SELECT
    * EXCLUDE (update_id, changed_at, received_at)
        REPLACE (coalesce(gender, 'UNKNOWN') AS gender, coalesce(insurance_type, 'UNKNOWN') AS insurance_type),
    changed_at AS last_changed_at
FROM (SELECT * FROM unique_patients UNION ALL BY NAME SELECT * FROM patient_messages WHERE patient_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
