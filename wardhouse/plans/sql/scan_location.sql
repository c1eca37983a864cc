-- uses: sources/delivered_records
SELECT dataset, file_name, count(*) AS records FROM delivered_fields GROUP BY ALL
