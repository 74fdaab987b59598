with steps as (
    select
        *, (ticket_date - lag(ticket_date) over (partition by cinema_id, ticket_type order by ticket_date))::int as step
    from observations
),
counted as (select *, count(step) over (partition by cinema_id, ticket_type, step) as n from steps)
select
    cinema_id, ticket_type,
    count(*) as n_observations,
    first(step order by n desc, step) as step_days,
    max(n) as n_regular,
    max(ticket_date) as last_day,
    last_day + step_days as next_day
from counted
group by cinema_id, ticket_type
