select
    cinema_id, ticket_date, ticket_type,
    count(*) as n_rows,
    sum(qty)::bigint as qty,
    sum(total_amount)::decimal(20, 2) as total_amount,
    max(posted_at) as last_posted_at,
    count(distinct (posted_at >= '2025-01-01')::int + (posted_at >= '2025-02-01')::int)::int as n_batches
from ticket_sales
where cinema_id is not null and ticket_date is not null and ticket_type is not null
group by all
