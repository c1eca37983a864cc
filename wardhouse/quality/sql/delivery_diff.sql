-- uses: sources/delivered_records
WITH steps AS (
    SELECT delivery_date AS later, lag(delivery_date) OVER (ORDER BY delivery_date) AS earlier
    FROM (SELECT DISTINCT delivery_date FROM csv_lines)
    QUALIFY earlier IS NOT NULL
),
versions AS (
    SELECT
        delivery_date,
        dataset,
        f[1] AS record_id,
        list_sort(list(
            DISTINCT list_resize(f, CASE dataset WHEN 'patients' THEN 9 WHEN 'encounters' THEN 8 ELSE 6 END)
        )) AS records
    FROM delivered_fields
    WHERE f[1] IS NOT NULL
    GROUP BY ALL
)
SELECT
    later AS delivery_date,
    dataset,
    record_id,
    CASE WHEN was.records IS NULL THEN 'added' WHEN now.records IS NULL THEN 'removed' ELSE 'changed' END AS change_type
FROM (SELECT * FROM steps JOIN versions ON delivery_date = earlier) was
FULL JOIN (SELECT * FROM steps JOIN versions ON delivery_date = later) now USING (later, dataset, record_id)
WHERE was.records IS DISTINCT FROM now.records
