-- The archived lines split into fields, then as the reader types them, then as Bronze rows.
delivered_fields AS (
    SELECT
        delivery_date,
        dataset,
        file_name,
        [
            nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS f,
        {
            ingestion_date: delivery_date,
            ingestion_ts: delivery_date::TIMESTAMP,
            source_file: file_name,
            source_system: 'faker_healthcare',
            batch_id: dataset[:-2] || '_' || delivery_date
        } AS lineage
    FROM csv_lines
    WHERE dataset IN ('patients', 'encounters', 'treatments') AND line_no <> 1 AND trim(line_text, ' ') <> ''
),
scanned_patients AS (
    SELECT
        CASE WHEN regexp_full_match(f[1], '[+-]?\d+') THEN try_cast(f[1] AS BIGINT) END AS patient_id,
        f[2] AS first_name, f[3] AS last_name, f[4] AS gender, f[5] AS date_of_birth, f[6] AS email,
        f[7] AS phone_number, f[8] AS insurance_type, f[9] AS registration_date, lineage
    FROM delivered_fields
    WHERE dataset = 'patients'
),
scanned_encounters AS (
    SELECT
        f[1] AS encounter_id,
        CASE WHEN regexp_full_match(f[2], '[+-]?\d+') THEN try_cast(f[2] AS BIGINT) END AS patient_id,
        f[3] AS encounter_timestamp, f[4] AS encounter_type, f[5] AS diagnosis, f[6] AS doctor_id,
        f[7] AS hospital_unit, f[8] AS status, lineage
    FROM delivered_fields
    WHERE dataset = 'encounters'
),
scanned_treatments AS (
    SELECT
        f[1] AS treatment_id, f[2] AS encounter_id, f[3] AS procedure_name,
        CASE WHEN regexp_full_match(f[4], '\d{4}-\d\d-\d\d') AND f[4] >= '0001'
            THEN try_cast(f[4] AS DATE) END AS procedure_date,
        CASE WHEN regexp_full_match(f[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity')
            THEN try_cast(f[5] AS DOUBLE) END AS cost,
        f[6] AS status, lineage
    FROM delivered_fields
    WHERE dataset = 'treatments'
),
bronze_patients AS (
    SELECT
        * EXCLUDE (lineage) REPLACE (
            CASE WHEN regexp_full_match(date_of_birth, '\d{4}-\d\d-\d\d') AND date_of_birth >= '0001'
                THEN try_cast(date_of_birth AS DATE) END AS date_of_birth,
            CASE WHEN regexp_full_match(registration_date, '\d{4}-\d\d-\d\d') AND registration_date >= '0001'
                THEN try_cast(registration_date AS DATE) END AS registration_date
        ),
        lineage.*
    FROM scanned_patients
),
bronze_encounters AS (
    SELECT
        * EXCLUDE (lineage) REPLACE (
            CASE WHEN regexp_full_match(encounter_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                    AND encounter_timestamp >= '0001'
                THEN try_strptime(encounter_timestamp, '%Y-%m-%d %H:%M:%S') END AS encounter_timestamp
        ),
        lineage.*
    FROM scanned_encounters
),
bronze_treatments AS (
    SELECT * EXCLUDE (lineage), lineage.* FROM scanned_treatments
)
