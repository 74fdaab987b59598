select
    cinema_id, window_start,
    count(*) as n_reviews,
    count(score) as n_scored,
    count(*) filter (score <= 0) as n_unhappy,
    min(score) as lowest_sentiment,
    n_unhappy / nullif(n_scored, 0) as unhappy_share
from (
    select
        cinema_id,
        (review_date::date - unnest(range(7))::int)::timestamp as window_start,
        if(isfinite(sentiment), sentiment, null) as score
    from review_archive
    where cinema_id is not null and review_date is not null
)
group by cinema_id, window_start
