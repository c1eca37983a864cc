SELECT * FROM treatments QUALIFY count(treatment_id) OVER (PARTITION BY treatment_id) > 1
