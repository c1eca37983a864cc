-- uses: layers/clean_records
WITH RECURSIVE held AS (
    SELECT DISTINCT patient_id, diagnosis FROM kept_encounters WHERE status = 'COMPLETED' AND diagnosis <> ''
),
population AS (
    SELECT count(DISTINCT patient_id) AS n, greatest(5, n / 200) AS needed FROM held
),
frequent (patient_id, members) AS (
    SELECT patient_id, [diagnosis] FROM held
    QUALIFY count(*) OVER (PARTITION BY diagnosis) >= (SELECT needed FROM population)
    UNION ALL
    SELECT patient_id, list_append(members, diagnosis)
    FROM frequent JOIN held USING (patient_id)
    WHERE diagnosis > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, diagnosis) >= (SELECT needed FROM population)
)
SELECT
    array_to_string(members, '|') AS diagnoses,
    len(members)::INT AS set_size,
    count(*) AS patients,
    count(*) / (SELECT n FROM population) AS support
FROM frequent
WHERE len(members) > 1
GROUP BY members
