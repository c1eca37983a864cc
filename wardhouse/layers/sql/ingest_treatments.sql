-- uses: sources/delivered_records
SELECT * FROM bronze_treatments
