-- uses: layers/clean_records
WITH counts AS (
    SELECT hospital_unit, date_trunc('month', encounter_timestamp)::DATE AS month_start, diagnosis, count(*) AS n
    FROM kept_encounters
    WHERE encounter_timestamp IS NOT NULL AND diagnosis IS NOT NULL
    GROUP BY ALL
)
SELECT
    hospital_unit,
    month_start,
    row_number() OVER (PARTITION BY hospital_unit, month_start ORDER BY n DESC, diagnosis)::INT AS diagnosis_rank,
    diagnosis,
    n AS encounters,
    n / sum(n) OVER (PARTITION BY hospital_unit, month_start) AS share
FROM counts
QUALIFY diagnosis_rank <= 5
