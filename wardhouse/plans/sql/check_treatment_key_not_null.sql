SELECT * FROM treatments WHERE treatment_id IS NULL
