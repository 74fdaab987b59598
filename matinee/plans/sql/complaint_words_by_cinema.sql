with unhappy as (
    select *, count(*) over (partition by cinema_id) as n_unhappy
    from review_archive
    where cinema_id is not null and review_en is not null and sentiment <= 0
),
counted as (
    select cinema_id, word, n_unhappy, count(distinct review_id) as n_reviews
    from (select *, lower(unnest(regexp_extract_all(review_en, '[\p{L}\p{M}]+'))) as word from unhappy)
    where word in (select term from sentiment_terms where weight < 0)
    group by all
)
select
    cinema_id,
    (row_number() over (partition by cinema_id order by n_reviews desc, word))::int as word_rank,
    word, n_reviews,
    n_reviews / n_unhappy as review_share
from counted
qualify word_rank <= 5
