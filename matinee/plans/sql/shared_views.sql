-- What several of the queries in this folder build on. DuckDB skips the parts that a query does not use.
with calendar_days as (
    select
        date_value,
        year(date_value)::int as year,
        month(date_value)::int as month,
        strftime(date_value, '%b') as month_name,
        day(date_value)::int as day_of_month,
        isodow(date_value)::varchar as day_of_week,
        strftime(date_value, '%a') as day_name,
        week(date_value)::int as week_of_year,
        dayofyear(date_value)::int as day_of_year,
        (week(date_value) in (8, 9, 14, 15, 16, 17, 22, 23, 31, 32, 33, 34, 35, 36, 44, 45, 51, 52, 53))::int
            as is_school_holiday_week
    from (select date '2020-01-01' + n::int as date_value from range(2555) as offsets(n))
),
daily_totals as (
    select
        cinema_id, ticket_type, ticket_date,
        count(*) as n_rows,
        count(*) - count(qty) as n_null_qty,
        sum(qty)::bigint as qty,
        sum(total_amount)::decimal(20, 2) as total_amount
    from ticket_sales
    group by all
),
observations as (
    select cinema_id, ticket_type, ticket_date, qty
    from daily_totals semi join ticket_types using (ticket_type)
    where cinema_id is not null and qty is not null and ticket_date between '2020-01-01' and '2026-12-29'
),
predictions as (
    select distinct *, replace(series, '"', '') as ticket_type, ts::date as ticket_date from past_predictions
),
scored_predictions as (
    select predictions.*, qty as actual
    from predictions join daily_totals using (cinema_id, ticket_type, ticket_date)
    where isfinite(forecast) and qty is not null
),
till_lines as (
    select
        line_id, file_name,
        list_transform(string_split(raw_line, ','), lambda one: nullif(trim(one, ' '), '')) as f,
        if(regexp_full_match(f[1], '[0-9]{1,18}'), try_cast(f[1] as bigint), null) as cinema_id,
        if(regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') and f[2] >= '0001', try_cast(f[2] as date), null)
            as ticket_date,
        f[3] as ticket_type,
        if(regexp_full_match(f[4], '-?[0-9]+(\.[0-9]+)?'), try_cast(try_cast(f[4] as decimal(38, 0)) as bigint), null)
            as qty,
        if(regexp_full_match(f[5], '-?[0-9]+(\.[0-9]+)?'), try_cast(f[5] as decimal(38, 2)), null) as amount,
        try_cast(amount as decimal(10, 2)) as total_amount,
        case
            when raw_line is null then 'no line'
            when len(f) != 5 then 'wrong field count'
            when f[1] is not null and cinema_id is null then 'bad cinema_id'
            when f[2] is not null and ticket_date is null then 'bad ticket_date'
            when f[4] is not null and qty is null then 'bad qty'
            when f[5] is not null and total_amount is null then 'bad total_amount'
        end as reason
    from till_exports
),
titled_reviews as (
    select
        *,
        case
            when sentiment > 0.5 and not isnan(sentiment) then ' 😊 '
            when sentiment > 0 and not isnan(sentiment) then ' 🤨 '
            else ' 🤬 '
        end as band,
        case lang when 'en' then ' 🇬🇧 ' when 'fr' then ' 🇫🇷 ' else ' 🏴 ' end as badge,
        strftime(review_date, '%Y-%m-%d %H:%M:%S') || ' | ' || left(review, 40) || ' ... ' || band || badge as title
    from review_archive
)
