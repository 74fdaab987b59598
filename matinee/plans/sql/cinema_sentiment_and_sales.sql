with events as (
    select cinema_id, ticket_date as day, qty from ticket_sales
    union all by name
    select cinema_id, review_date::date as day, review_id, offer, if(isfinite(sentiment), sentiment, null) as score
    from review_archive
)
select
    cinema_id,
    date_trunc('month', day)::date as month_start,
    cinema_name,
    sum(qty)::bigint as qty,
    count(review_id) as n_reviews,
    count(*) filter (score > 0.5) as n_happy,
    count(*) filter (score > 0 and score <= 0.5) as n_mixed,
    count(*) filter (score <= 0) as n_unhappy,
    count(offer) as n_offers,
    if(sum(qty) > 0, 1000 * n_unhappy / sum(qty), null) as unhappy_per_1000
from events left join cinemas using (cinema_id)
where cinema_id is not null and day is not null
group by 1, 2, 3
