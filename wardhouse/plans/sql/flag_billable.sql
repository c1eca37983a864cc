SELECT *, status = 'COMPLETED' AS is_billable FROM treatments
