-- uses: sources/delivered_records
WITH watched(dataset, column_name, place) AS (
    VALUES
        ('patients', 'gender', 4), ('patients', 'insurance_type', 8),
        ('encounters', 'encounter_type', 4), ('encounters', 'diagnosis', 5),
        ('encounters', 'hospital_unit', 7), ('encounters', 'status', 8),
        ('treatments', 'procedure_name', 3), ('treatments', 'status', 6)
),
steps AS (
    SELECT delivery_date AS later, lag(delivery_date) OVER (ORDER BY delivery_date) AS earlier
    FROM (SELECT DISTINCT delivery_date FROM csv_lines)
    QUALIFY earlier IS NOT NULL
),
counts AS (
    SELECT
        later,
        w.dataset,
        column_name,
        count(*) FILTER (delivery_date = later) AS now,
        count(*) FILTER (delivery_date = earlier) AS was,
        sum(now) OVER checked::BIGINT AS records,
        sum(was) OVER checked::BIGINT AS previous_records
    FROM steps
    CROSS JOIN watched w
    LEFT JOIN delivered_fields d ON d.dataset = w.dataset AND delivery_date IN (later, earlier)
    GROUP BY later, w.dataset, column_name, f[place]
    WINDOW checked AS (PARTITION BY later, w.dataset, column_name)
)
SELECT
    later AS delivery_date,
    dataset,
    column_name,
    records,
    previous_records,
    sum(abs(now * previous_records - was * records)) / nullif(2 * records * previous_records, 0) AS distance,
    coalesce(distance > 0.1, false) OR 5 * abs(records - previous_records) > previous_records AS drifted
FROM counts
GROUP BY later, dataset, column_name, records, previous_records
