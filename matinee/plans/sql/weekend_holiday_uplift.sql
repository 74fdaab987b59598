with means as (
    select
        cinema_id, ticket_type, is_school_holiday_week,
        (isodow(ticket_date) > 5)::int as is_weekend,
        count(*) as n_days,
        avg(qty) as mean_qty
    from observations join calendar_days on date_value = ticket_date
    group by all
)
select means.*, means.mean_qty / nullif(ordinary.mean_qty, 0) as uplift
from means
left join (from means where is_school_holiday_week = 0 and is_weekend = 0) as ordinary using (cinema_id, ticket_type)
