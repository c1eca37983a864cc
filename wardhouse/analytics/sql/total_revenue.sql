-- uses: layers/clean_records
SELECT count(*) AS billable_treatments, sum(finite_cost) AS total_revenue
FROM kept_treatments
WHERE status = 'COMPLETED'
