with kinds as (
    select
        *,
        1 + (isodow(ticket_date) > 5)::int + 2 * (
            week(ticket_date) not in (select week_of_year from calendar_days where is_school_holiday_week = 1)
        )::int as kind
    from ticket_sales
)
select
    cinema_id, ticket_date, ticket_type, total_amount,
    (case ticket_type
        when 'Adult' then [3, 4, 2, 2.5][kind]
        when 'Child' then [4, 4, 0.5, 2][kind]
        when 'Senior' then [1, 0.8, 2, 1.75][kind]
    end)::decimal(3, 2) as factor,
    (total_amount * factor)::decimal(14, 4) as scaled_amount
from kinds
