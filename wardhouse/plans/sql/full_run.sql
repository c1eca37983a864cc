-- uses: sources/delivered_records
-- uses: plans/delivery_verdicts
SELECT v.*, g.*
FROM verdicts v
LEFT JOIN LATERAL (
    SELECT
        (SELECT count(*) FROM bronze_patients WHERE ingestion_date = v.delivery_date) AS dim_patient_rows,
        (SELECT count(*) FROM bronze_encounters WHERE ingestion_date = v.delivery_date) AS fact_encounter_rows,
        (SELECT count(*) FROM bronze_treatments WHERE ingestion_date = v.delivery_date) AS fact_treatment_rows,
        (
            SELECT sum(cost) FROM bronze_treatments
            WHERE ingestion_date = v.delivery_date AND status = 'COMPLETED' AND isfinite(cost)
        ) AS total_cost,
        (
            SELECT sum(cost) FROM bronze_treatments
            WHERE ingestion_date = v.delivery_date AND status = 'CANCELLED' AND isfinite(cost)
        ) AS revenue_lost
    WHERE v.last_layer = 'gold'
) g ON true
