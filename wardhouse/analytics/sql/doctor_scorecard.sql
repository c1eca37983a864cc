-- uses: layers/clean_records
WITH bills AS (
    SELECT encounter_id, sum(finite_cost) AS billed FROM kept_treatments WHERE status = 'COMPLETED' GROUP BY ALL
)
SELECT
    hospital_unit,
    doctor_id,
    count(*) AS encounters,
    count(DISTINCT patient_id) AS patients,
    count(*) FILTER (status = 'CANCELLED') / count(*) AS cancellation_rate,
    coalesce(sum(billed), 0) AS revenue,
    rank() OVER (PARTITION BY hospital_unit ORDER BY count(*) DESC)::INT AS volume_rank
FROM kept_encounters LEFT JOIN bills USING (encounter_id)
WHERE doctor_id IS NOT NULL
GROUP BY hospital_unit, doctor_id
