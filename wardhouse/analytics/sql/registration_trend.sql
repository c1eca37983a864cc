-- uses: layers/clean_records
SELECT year(registration_date)::INT AS year, month(registration_date)::INT AS month, count(*) AS registrations
FROM kept_patients
GROUP BY ALL
