with grid as (
    select *, date '2024-01-01' + unnest(range(167))::int as ticket_date
    from (select cinema_id, unnest((select list(ticket_type) from ticket_types)) as ticket_type from cinemas)
),
runs as (from predictions where model_name = 'spring_fast')
select
    'Actual' as row_kind, cinema_id, ticket_type, ticket_date::timestamp as date_value, qty as actual,
    null::double as forecast, null::double as lower_bound, null::double as upper_bound
from grid left join daily_totals using (cinema_id, ticket_type, ticket_date)
union all
select 'Forecast', cinema_id, ticket_type, ts, null, forecast, lower_bound, upper_bound
from runs
where issued_on = (select max(issued_on) from runs) and ts >= '2024-06-08'
