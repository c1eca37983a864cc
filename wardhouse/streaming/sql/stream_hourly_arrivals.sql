-- uses: sources/feed_messages
SELECT
    date_trunc('hour', encounter_timestamp) AS hour_start,
    hospital_unit,
    count(DISTINCT encounter_id) AS encounters,
    count(DISTINCT encounter_id) FILTER (encounter_type = 'EMERGENCY') AS emergencies
FROM encounter_messages
WHERE encounter_id IS NOT NULL AND encounter_timestamp IS NOT NULL
GROUP BY ALL
