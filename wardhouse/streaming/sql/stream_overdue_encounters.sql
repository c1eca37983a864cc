-- uses: sources/feed_messages
-- uses: analytics/encounter_spans
WITH spans AS (
    SELECT
        *,
        epoch_us(coalesce(closed_at, (SELECT max(changed_at) FROM encounter_messages))) - epoch_us(opened_at) AS micros
    FROM encounter_spans
)
SELECT encounter_id, opened_at, closed_at, micros // 1000000 AS open_seconds FROM spans WHERE micros > 48 * 3600e6
