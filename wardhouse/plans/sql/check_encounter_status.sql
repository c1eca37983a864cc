SELECT * FROM encounters WHERE status NOT IN ('COMPLETED', 'CANCELLED', 'IN_PROGRESS')
