SELECT * FROM encounters QUALIFY count(encounter_id) OVER (PARTITION BY encounter_id) > 1
