with sold as (from ticket_sales where qty is not null),
listed as (
    from sold semi join ticket_types using (ticket_type) where ticket_date between '2023-03-01' and '2025-01-30'
),
series as (
    select 'seniors' as model_name, list(distinct ticket_date) as days
    from sold where ticket_type = 'Senior' and ticket_date between '2020-01-01' and '2026-12-29'
    union all
    select 'by_type', list(distinct ticket_date) from listed group by ticket_type
    union all
    select 'by_cinema', list(distinct ticket_date)
    from listed where cinema_id is not null group by cinema_id, ticket_type
    union all
    select unnest(['by_type', 'by_cinema']), null
)
select
    model_name,
    'fast' as method,
    count(*) filter (len(days) > 1) as n_series,
    count(*) filter (len(days) = 1) as n_skipped,
    coalesce(sum(len(days)) filter (len(days) > 1), 0)::bigint as n_observations,
    min(list_min(days)) filter (len(days) > 1) as first_day,
    max(list_max(days)) filter (len(days) > 1) as last_day
from series
group by model_name
