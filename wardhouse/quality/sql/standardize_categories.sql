WITH spellings (table_name, column_name, raw_value, standards) AS (
    SELECT 'patients', 'gender', gender, ['M', 'F'] FROM patients
    UNION ALL
    SELECT 'patients', 'insurance_type', insurance_type, ['PRIVATE', 'MEDICARE', 'MEDICAID', 'SELF_PAY'] FROM patients
    UNION ALL
    SELECT 'encounters', 'encounter_type', encounter_type, ['OUTPATIENT', 'INPATIENT', 'EMERGENCY'] FROM encounters
    UNION ALL
    SELECT 'encounters', 'hospital_unit', hospital_unit, ['CARDIOLOGY', 'NEUROLOGY', 'ORTHOPEDICS', 'GENERAL']
    FROM encounters
    UNION ALL
    SELECT 'encounters', 'status', status, ['COMPLETED', 'CANCELLED', 'IN_PROGRESS'] FROM encounters
    UNION ALL
    SELECT 'treatments', 'procedure_name', procedure_name, ['MRI', 'X-RAY', 'CT SCAN', 'BLOOD TEST', 'SURGERY']
    FROM treatments
    UNION ALL
    SELECT 'treatments', 'status', status, ['COMPLETED', 'CANCELLED', 'SCHEDULED'] FROM treatments
),
counted AS (
    SELECT
        *,
        upper(regexp_replace(raw_value, '[^A-Za-z]', '', 'g')) AS letters,
        CASE letters WHEN 'MALE' THEN 'M' WHEN 'FEMALE' THEN 'F' WHEN 'CANCELED' THEN 'CANCELLED' ELSE letters END
            AS meant
    FROM (SELECT *, count(*) AS row_count FROM spellings GROUP BY ALL)
)
SELECT
    table_name,
    column_name,
    raw_value,
    coalesce([s FOR s IN standards IF regexp_replace(s, '[^A-Z]', '', 'g') = meant][1], 'UNKNOWN') AS standard_value,
    row_count
FROM counted
