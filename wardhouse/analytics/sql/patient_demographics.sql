-- uses: layers/clean_records
SELECT
    gender,
    insurance_type,
    CASE WHEN date_of_birth <= DATE '2026-01-01'
        THEN ((2026 - year(date_of_birth) - (dayofyear(date_of_birth) > 1)::INT) // 10 * 10)::INT END AS age_decade,
    count(*) AS patients
FROM kept_patients
GROUP BY ALL
