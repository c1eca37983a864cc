WITH declared (dataset, header) AS (
    VALUES
        ('patients', 'patient_id,first_name,last_name,gender,date_of_birth,email,phone_number,insurance_type,'
            || 'registration_date'),
        ('encounters', 'encounter_id,patient_id,encounter_timestamp,encounter_type,diagnosis,doctor_id,'
            || 'hospital_unit,status'),
        ('treatments', 'treatment_id,encounter_id,procedure_name,procedure_date,cost,status')
),
lines AS (
    SELECT
        *,
        line_no <> 1 AND trim(line_text, ' ') <> '' AS is_record,
        len(string_split(header, ',')) AS expected,
        1 + list_sum([len(string_split(part, ',')) - 1 FOR part IN string_split(line_text, '"')[1:-1:2]]) AS fields
    FROM csv_lines JOIN declared USING (dataset)
)
SELECT
    delivery_date,
    dataset,
    file_name,
    bool_or(line_no = 1 AND line_text = header) AS header_ok,
    count(*) FILTER (line_no <> 1 AND NOT is_record) AS blank_lines,
    count(*) FILTER (is_record) AS records,
    count(*) FILTER (is_record AND fields < expected) AS short_records,
    count(*) FILTER (is_record AND fields > expected) AS long_records
FROM lines
GROUP BY ALL
