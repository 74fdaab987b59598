with sales as (
    select *, ticket_date - (isodow(ticket_date) - 1)::int as week_start
    from ticket_sales semi join ticket_types using (ticket_type) left join cinemas using (cinema_id)
    where ticket_date between '2020-01-01' and '2026-12-29'
),
weeks as (
    select
        level_name, region_name, ticket_type, week_start,
        sum(qty)::bigint as qty,
        sum(total_amount)::decimal(20, 2) as total_amount,
        count(distinct cinema_id) as n_cinemas
    from (
        select 'region' as level_name, * replace (coalesce(region_name, 'unknown') as region_name) from sales
        union all
        select 'chain', * replace ('all' as region_name) from sales
    )
    group by all
)
select weeks.*, earlier.qty as qty_year_before
from weeks
left join (select * replace (week_start + 364 as week_start) from weeks) as earlier
    using (level_name, region_name, ticket_type, week_start)
