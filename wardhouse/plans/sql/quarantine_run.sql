WITH patient_outcomes AS (
    SELECT
        patient_id,
        CASE
            WHEN patient_id IS NULL THEN 'null_key'
            WHEN row_number() OVER (PARTITION BY patient_id) > 1 THEN 'duplicate_key'
            ELSE 'kept'
        END AS outcome
    FROM patients
),
encounter_outcomes AS (
    SELECT
        encounter_id,
        coalesce(status NOT IN ('COMPLETED', 'CANCELLED', 'IN_PROGRESS'), false) AS bad_status,
        CASE
            WHEN encounter_id IS NULL THEN 'null_key'
            WHEN bad_status THEN 'invalid_status'
            WHEN row_number() OVER (PARTITION BY encounter_id, bad_status ORDER BY patient_id) > 1 THEN 'duplicate_key'
            WHEN patient_id IN (SELECT patient_id FROM patient_outcomes WHERE outcome = 'kept') THEN 'kept'
            ELSE 'orphan'
        END AS outcome
    FROM encounters
),
treatment_outcomes AS (
    SELECT
        cost,
        coalesce(status NOT IN ('COMPLETED', 'CANCELLED', 'SCHEDULED'), false) AS bad_status,
        coalesce(cost <= 0, false) AS bad_cost,
        CASE
            WHEN treatment_id IS NULL THEN 'null_key'
            WHEN bad_status THEN 'invalid_status'
            WHEN bad_cost THEN 'nonpositive_cost'
            WHEN row_number() OVER (
                PARTITION BY treatment_id, bad_status, bad_cost
                ORDER BY encounter_id, procedure_name, procedure_date, cost
            ) > 1 THEN 'duplicate_key'
            WHEN encounter_id IN (SELECT encounter_id FROM encounter_outcomes WHERE outcome = 'kept') THEN 'kept'
            ELSE 'orphan'
        END AS outcome
    FROM treatments
)
SELECT 'patients' AS table_name, outcome, count(*) AS row_count, NULL::DOUBLE AS total_cost
FROM patient_outcomes GROUP BY outcome
UNION ALL
SELECT 'encounters', outcome, count(*), NULL FROM encounter_outcomes GROUP BY outcome
UNION ALL
SELECT 'treatments', outcome, count(*), sum(cost) FILTER (isfinite(cost)) FROM treatment_outcomes GROUP BY outcome
