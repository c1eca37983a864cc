-- uses: sources/delivered_records
SELECT dataset, count(file_name) AS row_count
FROM (VALUES ('patients'), ('encounters'), ('treatments')) datasets (dataset)
LEFT JOIN delivered_fields USING (dataset)
GROUP BY dataset
