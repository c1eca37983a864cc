SELECT * FROM treatments SEMI JOIN encounters USING (encounter_id)
