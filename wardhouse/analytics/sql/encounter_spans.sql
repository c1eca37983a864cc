-- When each encounter of the feed opened and closed.
encounter_spans AS (
    SELECT
        encounter_id,
        hospital_unit,
        changed_at AS opened_at,
        (
            SELECT min(changed_at) FROM encounter_messages c
            WHERE c.encounter_id = o.encounter_id
                AND c.status IN ('COMPLETED', 'CANCELLED')
                AND c.changed_at >= o.changed_at
        ) AS closed_at
    FROM encounter_messages o
    WHERE encounter_id IS NOT NULL AND status = 'IN_PROGRESS'
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY changed_at, update_id) = 1
)
