-- uses: sources/delivered_records
SELECT
    lineage.batch_id AS batch_id,
    dataset,
    delivery_date AS ingestion_date,
    count(*) AS row_count,
    count(DISTINCT file_name) AS source_files
FROM delivered_fields
GROUP BY ALL
