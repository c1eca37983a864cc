-- uses: layers/clean_records
WITH bills AS (
    SELECT encounter_id, sum(finite_cost) AS billed FROM kept_treatments WHERE status = 'COMPLETED' GROUP BY ALL
),
visits AS (
    SELECT
        *,
        epoch(encounter_timestamp)
            - epoch(lag(encounter_timestamp) OVER (PARTITION BY patient_id, diagnosis ORDER BY encounter_timestamp))
            AS pause
    FROM kept_encounters LEFT JOIN bills USING (encounter_id)
    WHERE encounter_timestamp IS NOT NULL AND diagnosis IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED'
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > 30 * 86400)
            OVER (PARTITION BY patient_id, diagnosis ORDER BY encounter_timestamp) AS episode
    FROM visits
)
SELECT
    patient_id,
    diagnosis,
    min(encounter_timestamp) AS started_at,
    max(encounter_timestamp) AS ended_at,
    count(*) AS encounters,
    coalesce(sum(billed), 0) AS billed
FROM numbered
GROUP BY patient_id, diagnosis, episode
