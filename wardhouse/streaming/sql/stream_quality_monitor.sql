-- uses: sources/feed_messages
SELECT
    received_at::DATE AS received_date,
    CASE
        WHEN treatment_id IS NULL THEN 'null_key'
        WHEN status NOT IN ('COMPLETED', 'CANCELLED', 'SCHEDULED') THEN 'invalid_status'
        WHEN cost <= 0 THEN 'nonpositive_cost'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS messages,
    count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS late_messages
FROM treatment_messages
GROUP BY ALL
