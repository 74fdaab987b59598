select
    (row_number() over (order by ticket_date desc, ticket_type, cinema_id))::int as row_rank,
    ticket_date::timestamp as ml_date_point, ticket_type, cinema_id, qty
from observations
where ticket_date between '2023-03-01' and '2025-01-30'
qualify row_rank <= 10
