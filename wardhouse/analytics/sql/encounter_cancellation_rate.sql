-- uses: layers/clean_records
SELECT
    hospital_unit,
    count(*) AS total_encounters,
    count(*) FILTER (status = 'CANCELLED') AS cancelled_count,
    cancelled_count / total_encounters AS cancellation_rate
FROM kept_encounters
GROUP BY hospital_unit
