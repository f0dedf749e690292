SELECT * REPLACE (coalesce(resolution_hours, median(resolution_hours) OVER ())::DOUBLE AS resolution_hours)
FROM support_tickets
