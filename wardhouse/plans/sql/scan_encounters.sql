-- uses: sources/delivered_records
SELECT * EXCLUDE (lineage) FROM scanned_encounters
