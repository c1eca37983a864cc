-- uses: sources/feed_messages
SELECT
    t.update_id AS treatment_update_id,
    e.update_id AS encounter_update_id,
    treatment_id,
    t.encounter_id,
    hospital_unit,
    (epoch_us(t.changed_at) - epoch_us(e.changed_at)) // 1000000 AS delay_seconds
FROM treatment_messages t
LEFT JOIN (SELECT * FROM encounter_messages WHERE status = 'IN_PROGRESS') e
    ON e.encounter_id = t.encounter_id AND t.changed_at BETWEEN e.changed_at AND e.changed_at + INTERVAL 24 HOUR
WHERE t.status = 'SCHEDULED'
