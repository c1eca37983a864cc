-- uses: layers/clean_records
-- uses: sources/feed_messages
WITH e AS (
    SELECT * FROM (SELECT * FROM unique_encounters UNION ALL BY NAME SELECT * FROM encounter_messages)
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
),
t AS (
    SELECT * FROM (SELECT * FROM unique_treatments UNION ALL BY NAME SELECT * FROM treatment_messages)
    QUALIFY row_number() OVER (PARTITION BY treatment_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
),
states AS (
    SELECT false AS is_new, treatment_id, hospital_unit, procedure_date, cost, status FROM kept_treatments
    UNION ALL
    SELECT true, treatment_id, hospital_unit, procedure_date, cost, t.status
    FROM t JOIN e USING (encounter_id)
    WHERE patient_id IN (SELECT patient_id FROM patients UNION SELECT patient_id FROM patient_updates)
),
booked AS (
    SELECT *, date_trunc('month', procedure_date)::DATE AS month_start
    FROM states
    WHERE treatment_id IS NOT NULL AND status = 'COMPLETED' AND isfinite(cost)
),
compared AS (
    SELECT
        a.*,
        b.cost AS other_cost,
        CASE
            WHEN b.treatment_id IS NULL THEN 'alone'
            WHEN a.hospital_unit IS DISTINCT FROM b.hospital_unit OR a.month_start IS DISTINCT FROM b.month_start
                THEN 'moved'
            ELSE 'stayed'
        END AS fate
    FROM booked a LEFT JOIN booked b ON a.treatment_id = b.treatment_id AND a.is_new <> b.is_new
)
SELECT
    hospital_unit,
    month_start,
    coalesce(sum(cost) FILTER (NOT is_new), 0) AS reported,
    coalesce(sum(cost) FILTER (is_new AND fate = 'alone'), 0) AS added,
    coalesce(sum(cost) FILTER (NOT is_new AND fate = 'alone'), 0) AS reversed,
    coalesce(sum(cost) FILTER (is_new AND fate = 'moved'), 0) AS moved_in,
    coalesce(sum(cost) FILTER (NOT is_new AND fate = 'moved'), 0) AS moved_out,
    coalesce(sum(cost - other_cost) FILTER (is_new AND fate = 'stayed'), 0) AS repriced,
    coalesce(sum(cost) FILTER (is_new), 0) AS restated
FROM compared
GROUP BY ALL
