-- uses: layers/clean_records
SELECT
    hospital_unit,
    sum(finite_cost) FILTER (status = 'COMPLETED') AS completed_cost,
    sum(finite_cost) FILTER (status = 'SCHEDULED') AS scheduled_cost,
    sum(finite_cost) FILTER (status = 'CANCELLED') AS cancelled_cost,
    coalesce(completed_cost, 0) / nullif(
        coalesce(completed_cost, 0) + coalesce(scheduled_cost, 0) + coalesce(cancelled_cost, 0), 0
    ) AS completed_share
FROM kept_treatments
GROUP BY hospital_unit
