select *, unnest((select list(ticket_type) from ticket_types)) as ticket_type from calendar_days
