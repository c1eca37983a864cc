-- uses: layers/clean_records
WITH cohorts AS (
    SELECT
        patient_id,
        date_trunc('month', registration_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM kept_patients
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, date_trunc('month', encounter_timestamp))::INT AS months_since,
    cohort_size,
    count(DISTINCT patient_id) AS active_patients,
    active_patients / cohort_size AS retention
FROM cohorts JOIN kept_encounters USING (patient_id)
WHERE status = 'COMPLETED' AND months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
