-- uses: layers/clean_records
SELECT status = 'COMPLETED' AS is_billable, count(*) AS total_treatments, sum(finite_cost) AS total_cost
FROM kept_treatments
GROUP BY ALL
