-- uses: layers/clean_records
WITH quartiles AS (
    SELECT procedure_name, costs[(len(costs) + 3) // 4] AS q1, costs[(3 * len(costs) + 3) // 4] AS q3
    FROM (SELECT procedure_name, list_sort(list(cost)) AS costs FROM kept_treatments WHERE isfinite(cost) GROUP BY ALL)
)
SELECT
    treatment_id,
    t.procedure_name,
    cost,
    q1,
    q3,
    CASE WHEN cost < q1 - 3 * (q3 - q1) THEN 'low' WHEN cost > q3 + 3 * (q3 - q1) THEN 'high' END AS side
FROM kept_treatments t JOIN quartiles q ON t.procedure_name IS NOT DISTINCT FROM q.procedure_name
WHERE isfinite(cost) AND side IS NOT NULL
