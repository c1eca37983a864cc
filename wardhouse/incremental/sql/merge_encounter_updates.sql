-- uses: layers/clean_records
-- uses: sources/feed_messages
WITH versions AS (
    SELECT * FROM unique_encounters
    UNION ALL BY NAME
    SELECT * FROM encounter_messages
    WHERE encounter_id IS NOT NULL AND (status IS NULL OR status IN ('COMPLETED', 'CANCELLED', 'IN_PROGRESS'))
)
SELECT
    * EXCLUDE (update_id, changed_at, received_at),
    date_trunc('month', encounter_timestamp)::DATE AS month_start,
    changed_at AS last_changed_at
FROM versions
QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
