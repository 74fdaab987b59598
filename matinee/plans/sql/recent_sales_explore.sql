select cinema_id, qty, total_amount, days.*
from (select *, unnest((select list(ticket_type) from ticket_types)) as ticket_type from calendar_days) as days
left join ticket_sales as sales on sales.ticket_date = days.date_value and sales.ticket_type = days.ticket_type
where date_value >= '2024-12-31'
