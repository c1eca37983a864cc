SELECT * FROM treatments WHERE cost <= 0
