select
    line_id,
    if(loaded.line_id is null, 'rejected', 'loaded') as status,
    cinema_id, ticket_date, ticket_type, qty, total_amount
from till_exports left join (from till_lines where reason is null) as loaded using (line_id)
