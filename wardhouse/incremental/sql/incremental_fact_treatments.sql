-- uses: layers/clean_records
-- uses: sources/feed_messages
WITH e AS (
    SELECT * FROM (SELECT * FROM unique_encounters UNION ALL BY NAME SELECT * FROM encounter_messages)
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
),
t AS (
    SELECT * FROM (SELECT * FROM unique_treatments UNION ALL BY NAME SELECT * FROM treatment_messages)
    QUALIFY row_number() OVER (PARTITION BY treatment_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT
    treatment_id, encounter_id, patient_id, hospital_unit, diagnosis, procedure_name, procedure_date, cost, t.status,
    t.status = 'COMPLETED' AS is_billable
FROM t JOIN e USING (encounter_id)
WHERE treatment_id IS NOT NULL
