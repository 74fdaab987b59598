with grid as (
    select *, date '2023-03-01' + unnest(range(762))::int as ticket_date
    from (select cinema_id, unnest((select list(ticket_type) from ticket_types)) as ticket_type from cinemas)
)
select
    cinema_id, ticket_type,
    ticket_date::timestamp as ml_date_point,
    if(ticket_date <= '2025-01-30', 'train', 'score') as split_name,
    qty,
    calendar_days.* exclude (date_value)
from grid
left join daily_totals using (cinema_id, ticket_type, ticket_date)
join calendar_days on date_value = ticket_date
