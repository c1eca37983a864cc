SELECT * FROM treatments
