SELECT * FROM treatments WHERE status NOT IN ('COMPLETED', 'CANCELLED', 'SCHEDULED')
