-- Each message of the three feeds once, with its times in UTC and its record typed.
patient_messages AS (
    SELECT DISTINCT * REPLACE (
        make_timestamp(epoch_us(changed_at)) AS changed_at,
        make_timestamp(epoch_us(received_at)) AS received_at,
        CASE WHEN regexp_full_match(date_of_birth, '\d{4}-\d\d-\d\d') AND date_of_birth >= '0001'
            THEN try_cast(date_of_birth AS DATE) END AS date_of_birth,
        CASE WHEN regexp_full_match(registration_date, '\d{4}-\d\d-\d\d') AND registration_date >= '0001'
            THEN try_cast(registration_date AS DATE) END AS registration_date
    )
    FROM patient_updates
),
encounter_messages AS (
    SELECT DISTINCT * REPLACE (
        make_timestamp(epoch_us(changed_at)) AS changed_at,
        make_timestamp(epoch_us(received_at)) AS received_at,
        CASE WHEN regexp_full_match(encounter_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                AND encounter_timestamp >= '0001'
            THEN try_strptime(encounter_timestamp, '%Y-%m-%d %H:%M:%S') END AS encounter_timestamp
    )
    FROM encounter_updates
),
treatment_messages AS (
    SELECT DISTINCT * REPLACE (
        make_timestamp(epoch_us(changed_at)) AS changed_at,
        make_timestamp(epoch_us(received_at)) AS received_at
    )
    FROM treatment_updates
)
