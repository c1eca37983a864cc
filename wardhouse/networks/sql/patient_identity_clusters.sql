-- uses: layers/clean_records
WITH RECURSIVE details AS (
    SELECT
        patient_id,
        date_of_birth,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address,
        translate(trim(first_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
        right(regexp_replace(regexp_extract(phone_number, '^[^xX]*'), '[^0-9]', '', 'g'), 10) AS phone
    FROM typed_patients
    WHERE patient_id IS NOT NULL
),
links AS (
    SELECT a.patient_id AS src, b.patient_id AS dst
    FROM details a JOIN details b USING (address, name)
    WHERE contains(address, '@') AND name <> ''
    UNION
    SELECT a.patient_id, b.patient_id
    FROM details a JOIN details b USING (phone, date_of_birth)
    WHERE length(phone) = 10
),
reachable (patient_id, other_id) AS (
    SELECT patient_id, patient_id FROM details
    UNION
    SELECT patient_id, dst FROM reachable JOIN links ON src = other_id
)
SELECT patient_id, min(other_id) AS person_id, count(*) AS cluster_size FROM reachable GROUP BY patient_id
