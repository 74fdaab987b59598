with cents as (
    select sales.*, (total_amount * 100)::bigint as paid, nullif((price * 100)::bigint, 0) as each
    from ticket_sales as sales left join ticket_types using (ticket_type)
)
select
    cinema_id, ticket_date, ticket_type, qty, total_amount,
    sign(paid) * sign(each) * ((2 * abs(paid) + abs(each)) // (2 * abs(each))) as units,
    qty - units as qty_gap
from cents
