SELECT encounter_id.nullif('') AS encounter_id, patient_id, nullif(COLUMNS(* EXCLUDE (encounter_id, patient_id)), '')
FROM encounters
