-- For each delivery: its records, the first gate that it fails and the last layer that a run writes.
broken_gates (ingestion_date, place, gate) AS (
    SELECT ingestion_date, 1, 'patients.null_key' FROM bronze_patients WHERE patient_id IS NULL
    UNION ALL
    SELECT ingestion_date, 2, 'patients.duplicate_key' FROM bronze_patients
    GROUP BY ingestion_date, patient_id HAVING count(patient_id) > 1
    UNION ALL
    SELECT ingestion_date, 3, 'encounters.null_key' FROM bronze_encounters WHERE encounter_id IS NULL
    UNION ALL
    SELECT ingestion_date, 4, 'encounters.duplicate_key' FROM bronze_encounters
    GROUP BY ingestion_date, encounter_id HAVING count(encounter_id) > 1
    UNION ALL
    SELECT ingestion_date, 5, 'encounters.invalid_status' FROM bronze_encounters
    WHERE status NOT IN ('COMPLETED', 'CANCELLED', 'IN_PROGRESS')
    UNION ALL
    SELECT ingestion_date, 6, 'treatments.null_key' FROM bronze_treatments WHERE treatment_id IS NULL
    UNION ALL
    SELECT ingestion_date, 7, 'treatments.duplicate_key' FROM bronze_treatments
    GROUP BY ingestion_date, treatment_id HAVING count(treatment_id) > 1
    UNION ALL
    SELECT ingestion_date, 8, 'treatments.invalid_status' FROM bronze_treatments
    WHERE status NOT IN ('COMPLETED', 'CANCELLED', 'SCHEDULED')
    UNION ALL
    SELECT ingestion_date, 9, 'treatments.nonpositive_cost' FROM bronze_treatments WHERE cost <= 0
    UNION ALL
    SELECT ingestion_date, 10, 'encounters.orphan'
    FROM bronze_encounters ANTI JOIN bronze_patients USING (ingestion_date, patient_id)
    UNION ALL
    SELECT ingestion_date, 11, 'treatments.orphan'
    FROM bronze_treatments ANTI JOIN bronze_encounters USING (ingestion_date, encounter_id)
),
verdicts AS (
    SELECT
        delivery_date,
        arg_min(gate, place) AS failed_gate,
        CASE WHEN min(place) IS NULL THEN 'gold' WHEN min(place) >= 10 THEN 'bronze' ELSE 'none' END AS last_layer,
        (SELECT count(*) FROM delivered_fields f WHERE f.delivery_date = d.delivery_date) AS records_read
    FROM (SELECT DISTINCT delivery_date FROM csv_lines) d
    LEFT JOIN broken_gates ON ingestion_date = delivery_date
    GROUP BY delivery_date
)
