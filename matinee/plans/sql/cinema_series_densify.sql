with grid as (
    select *, unnest((select list(date_value) from calendar_days)) as ticket_date
    from (select cinema_id, unnest((select list(ticket_type) from ticket_types)) as ticket_type from cinemas)
)
select cinema_id, ticket_type, ticket_date as date_value, coalesce(n_rows, 0) as n_rows, qty, total_amount
from grid left join daily_totals using (cinema_id, ticket_type, ticket_date)
