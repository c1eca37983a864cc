-- uses: sources/feed_messages
SELECT
    'encounters' AS table_name,
    encounter_id AS record_id,
    patient_id::VARCHAR AS parent_id,
    (SELECT min(received_at) FROM patient_messages m WHERE m.patient_id = e.patient_id) AS released_at
FROM encounters e ANTI JOIN patients USING (patient_id)
WHERE encounter_id IS NOT NULL AND patient_id IS NOT NULL
UNION
SELECT
    'treatments',
    treatment_id,
    encounter_id,
    (SELECT min(received_at) FROM encounter_messages m WHERE m.encounter_id = t.encounter_id)
FROM treatments t ANTI JOIN encounters USING (encounter_id)
WHERE treatment_id IS NOT NULL AND encounter_id IS NOT NULL
