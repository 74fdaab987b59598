select
    cinema_id, ticket_date, ticket_type,
    count(*) as n_postings,
    sum(qty)::bigint as qty,
    sum(total_amount)::decimal(20, 2) as total_amount,
    count(*) filter (posted_at::date - ticket_date >= 2) as n_late
from (select distinct * from ticket_sales)
where cinema_id is not null and ticket_date is not null and ticket_type is not null
group by all
