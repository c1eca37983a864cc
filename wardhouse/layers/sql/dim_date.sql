-- uses: layers/clean_records
SELECT date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day
FROM (SELECT DISTINCT encounter_timestamp AS date FROM kept_encounters)
