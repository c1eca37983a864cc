-- uses: sources/feed_messages
-- uses: analytics/encounter_spans
WITH openings AS (
    SELECT
        hospital_unit,
        opened_at,
        (
            SELECT count(*) FROM encounter_spans s
            WHERE s.hospital_unit IS NOT DISTINCT FROM o.hospital_unit
                AND s.opened_at <= o.opened_at
                AND coalesce(s.closed_at, 'infinity') > o.opened_at
        ) AS open_now
    FROM encounter_spans o
)
SELECT hospital_unit, opened_at::DATE AS census_date, count(*) AS opened, max(open_now) AS peak_open
FROM openings
GROUP BY ALL
