-- uses: sources/delivered_records
-- uses: plans/delivery_verdicts
WITH last_writes AS (
    SELECT layer, max(delivery_date) AS delivery_date
    FROM verdicts
    JOIN (VALUES ('bronze'), ('silver'), ('gold')) layers (layer) ON last_layer IN ('gold', layer)
    GROUP BY layer
)
SELECT
    layer,
    dataset,
    delivery_date,
    (
        SELECT count(*) FROM delivered_fields f WHERE f.delivery_date = w.delivery_date AND f.dataset = d.dataset
    ) AS row_count
FROM last_writes w, (VALUES ('patients'), ('encounters'), ('treatments')) d (dataset)
