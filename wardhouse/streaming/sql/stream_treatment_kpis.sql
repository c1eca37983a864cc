-- uses: sources/feed_messages
WITH latest AS (
    SELECT * FROM treatment_messages
    WHERE treatment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY treatment_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT
    procedure_name,
    count(*) AS total_treatments,
    count(*) FILTER (status = 'CANCELLED') AS cancelled_count,
    cancelled_count / total_treatments AS cancellation_rate,
    sum(cost) FILTER (status = 'COMPLETED' AND isfinite(cost)) AS total_cost,
    sum(cost) FILTER (status = 'CANCELLED' AND isfinite(cost)) AS revenue_lost
FROM latest
GROUP BY procedure_name
