-- uses: layers/clean_records
SELECT
    procedure_name,
    count(*) AS total_treatments,
    count(*) FILTER (status = 'CANCELLED') AS cancelled_count,
    cancelled_count / total_treatments AS cancellation_rate
FROM kept_treatments
GROUP BY procedure_name
