with latest as (
    from predictions
    where isfinite(lower_bound) and isfinite(upper_bound)
    qualify issued_on = max(issued_on) over (partition by model_name, cinema_id, series, ts)
)
select
    model_name, cinema_id, series, ts, issued_on, qty as actual, lower_bound, upper_bound,
    if(qty < lower_bound, 'below', 'above') as direction
from latest join daily_totals using (cinema_id, ticket_type, ticket_date)
where qty < lower_bound or qty > upper_bound
