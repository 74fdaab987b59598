select
    cinema_id, ticket_type,
    sum(n_rows)::bigint as n_rows,
    sum(n_null_qty)::bigint as n_null_qty,
    count(qty) as n_observations,
    min(ticket_date) filter (qty is not null) as first_day,
    max(ticket_date) filter (qty is not null) as last_day,
    last_day - first_day + 1 - n_observations as n_missing_days,
    if(n_observations < 2, 'skipped', 'trained') as status,
    if(n_observations < 2, 'fewer than two observations', null) as message
from daily_totals semi join ticket_types using (ticket_type)
where cinema_id is not null and ticket_date between '2023-03-01' and '2025-01-30'
group by cinema_id, ticket_type
