SELECT * FROM encounters WHERE encounter_id IS NULL
