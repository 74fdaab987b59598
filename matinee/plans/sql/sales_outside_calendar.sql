select
    cinema_id,
    case
        when ticket_date is null then 'no_date'
        when ticket_date not between '2020-01-01' and '2026-12-29' then 'date_outside'
        when ticket_type is null then 'no_type'
        when ticket_type in (select ticket_type from ticket_types) then 'matched'
        when lower(trim(ticket_type, ' ')) in (select lower(trim(ticket_type, ' ')) from ticket_types)
            then 'type_spelling'
        else 'type_unlisted'
    end as reason,
    count(*) as n_rows,
    sum(qty)::bigint as qty,
    sum(total_amount)::decimal(20, 2) as total_amount
from ticket_sales
group by 1, 2
