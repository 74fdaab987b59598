select
    cinema_id, ticket_type,
    ticket_date + 1 as gap_start,
    lead(ticket_date) over in_order - 1 as gap_end,
    (lead(ticket_date) over in_order - ticket_date - 1)::int as n_days,
    qty as qty_before,
    lead(qty) over in_order as qty_after
from observations
window in_order as (partition by cinema_id, ticket_type order by ticket_date)
qualify n_days > 0
