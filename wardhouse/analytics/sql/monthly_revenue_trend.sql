-- uses: layers/clean_records
WITH monthly AS (
    SELECT hospital_unit, date_trunc('month', procedure_date)::DATE AS month_start, sum(cost) AS revenue
    FROM kept_treatments
    WHERE status = 'COMPLETED' AND procedure_date IS NOT NULL AND isfinite(cost)
    GROUP BY ALL
)
SELECT
    m.*,
    p.revenue AS previous_revenue,
    sum(m.revenue) OVER (PARTITION BY m.hospital_unit, year(m.month_start) ORDER BY m.month_start) AS year_to_date
FROM monthly m
LEFT JOIN monthly p
    ON p.hospital_unit IS NOT DISTINCT FROM m.hospital_unit AND p.month_start + INTERVAL 1 MONTH = m.month_start
