with priced as (
    select sales.*, if(total_amount is null and qty > 0, try_cast(qty * price as decimal(10, 2)), null) as filler
    from ticket_sales as sales left join ticket_types using (ticket_type)
)
select * exclude (filler) replace (coalesce(total_amount, filler) as total_amount), filler is not null as was_filled
from priced
