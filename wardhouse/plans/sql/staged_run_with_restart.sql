-- uses: sources/delivered_records
-- uses: plans/delivery_verdicts
WITH progress AS (
    SELECT *, CASE last_layer WHEN 'none' THEN 1 WHEN 'bronze' THEN 2 ELSE 4 END AS finished FROM verdicts
)
SELECT
    delivery_date,
    stage,
    CASE WHEN place <= finished THEN 'done' WHEN place = finished + 1 THEN 'failed' ELSE 'skipped' END AS state,
    CASE WHEN place <= finished THEN records_read END AS row_count
FROM progress, (VALUES (1, 'extract'), (2, 'validate'), (3, 'silver'), (4, 'gold')) stages (place, stage)
