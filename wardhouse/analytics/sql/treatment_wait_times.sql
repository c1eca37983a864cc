-- uses: layers/clean_records
WITH waits AS (
    SELECT procedure_name, encounter_type, list_sort(list(procedure_date - encounter_timestamp::DATE)) AS days
    FROM kept_treatments
    WHERE status = 'COMPLETED' AND procedure_date >= encounter_timestamp::DATE
    GROUP BY ALL
)
SELECT
    procedure_name,
    encounter_type,
    len(days) AS treatments,
    list_avg(days) AS mean_days,
    days[(len(days) + 1) // 2]::INT AS median_days,
    days[(9 * len(days) + 9) // 10]::INT AS p90_days
FROM waits
