-- uses: layers/clean_records
WITH bills AS (
    SELECT patient_id, sum(round(finite_cost * 100)::BIGINT)::BIGINT AS billed_cents
    FROM kept_treatments
    WHERE status = 'COMPLETED' AND finite_cost > 0
    GROUP BY patient_id
    HAVING billed_cents > 0
)
SELECT
    *,
    row_number() OVER ranking AS cost_rank,
    sum(billed_cents) OVER ranking / sum(billed_cents) OVER () AS cumulative_share
FROM bills
WINDOW ranking AS (ORDER BY billed_cents DESC, patient_id)
