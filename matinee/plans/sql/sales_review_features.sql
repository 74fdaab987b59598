select
    days.cinema_id, ticket_date, qty,
    count(*) filter (review_date >= ticket_date - 28) as n_reviews_28d,
    avg((sentiment <= 0)::int) filter (review_date >= ticket_date - 28) as unhappy_share_28d,
    arg_max(sentiment, (review_date, review_id)) as last_sentiment,
    (ticket_date - max(review_date)::date)::int as days_since_review
from (select cinema_id, ticket_date, sum(qty)::bigint as qty from ticket_sales group by all) as days
left join (from review_archive where isfinite(sentiment)) as scored
    on scored.cinema_id = days.cinema_id and review_date < ticket_date
where days.cinema_id is not null and ticket_date is not null
group by 1, 2, 3
