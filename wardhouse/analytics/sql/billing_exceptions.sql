-- uses: layers/clean_records
WITH flagged AS (
    SELECT
        treatment_id,
        encounter_id,
        encounter_status IS NOT DISTINCT FROM 'CANCELLED' AS in_cancelled_encounter,
        coalesce(finite_cost <= 0, true) AS unpriced,
        CASE WHEN NOT unpriced AND procedure_name IS NOT NULL AND procedure_date IS NOT NULL THEN nullif(
            min(treatment_id) OVER (PARTITION BY encounter_id, procedure_name, procedure_date, cost), treatment_id
        ) END AS duplicate_of
    FROM kept_treatments
    WHERE status = 'COMPLETED'
)
SELECT * FROM flagged WHERE in_cancelled_encounter OR unpriced OR duplicate_of IS NOT NULL
