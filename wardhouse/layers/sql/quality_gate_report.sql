WITH gates (gate_order, table_name, gate, violations) AS (
    SELECT 1, 'patients', 'null_key', count(*) - count(patient_id) FROM patients
    UNION ALL
    SELECT 2, 'patients', 'duplicate_key', count(patient_id) - count(DISTINCT patient_id) FROM patients
    UNION ALL
    SELECT 3, 'encounters', 'null_key', count(*) - count(encounter_id) FROM encounters
    UNION ALL
    SELECT 4, 'encounters', 'duplicate_key', count(encounter_id) - count(DISTINCT encounter_id) FROM encounters
    UNION ALL
    SELECT 5, 'encounters', 'invalid_status', count(*) FROM encounters
    WHERE status NOT IN ('COMPLETED', 'CANCELLED', 'IN_PROGRESS')
    UNION ALL
    SELECT 6, 'treatments', 'null_key', count(*) - count(treatment_id) FROM treatments
    UNION ALL
    SELECT 7, 'treatments', 'duplicate_key', count(treatment_id) - count(DISTINCT treatment_id) FROM treatments
    UNION ALL
    SELECT 8, 'treatments', 'invalid_status', count(*) FROM treatments
    WHERE status NOT IN ('COMPLETED', 'CANCELLED', 'SCHEDULED')
    UNION ALL
    SELECT 9, 'treatments', 'nonpositive_cost', count(*) FROM treatments WHERE cost <= 0
)
SELECT *, gate_order IS NOT DISTINCT FROM min(gate_order) FILTER (violations > 0) OVER () AS stops_run FROM gates
