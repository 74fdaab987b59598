select
    cinema_id, ticket_date,
    sum(qty)::bigint as qty,
    sum(total_amount)::decimal(20, 2) as takings,
    sum(qty * price)::decimal(32, 2) as list_value,
    (list_value - takings)::decimal(33, 2) as shortfall
from ticket_sales join ticket_types using (ticket_type)
where ticket_type = 'Senior' and ticket_date >= '2024-01-01'
    and cinema_id is not null and qty is not null and total_amount is not null
group by cinema_id, ticket_date
having shortfall > 0
