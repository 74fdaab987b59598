select distinct pattern_no, review_id, cinema_id, review_date
from (
    select
        *,
        unnest([1, 2, 3, 4, 5]) as pattern_no,
        unnest(['%cramped%', '%waited __ minutes%', '%wasn''t%', '%ÉCRAN%', 'the %popcorn%stale%']) as pattern
    from customer_reviews
)
where lower(review) like lower(pattern)
