-- uses: layers/clean_records
SELECT procedure_name, sum(finite_cost) AS total_cost FROM kept_treatments WHERE status = 'COMPLETED' GROUP BY ALL
