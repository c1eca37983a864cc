-- uses: layers/clean_records
SELECT procedure_name, sum(finite_cost) AS revenue_lost FROM kept_treatments WHERE status = 'CANCELLED' GROUP BY ALL
