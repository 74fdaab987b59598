with fed as (
    select
        feed.*, old.review_en, old.sentiment, old.review_en_summary, old.offer,
        case
            when old.review_id is null then 'inserted'
            when old.lang is not distinct from feed.lang and old.review is not distinct from feed.review then 'updated'
            else 'rewritten'
        end as merge_action
    from (select distinct * exclude (stars) from customer_reviews) as feed
    left join review_archive as old using (review_id)
)
select review_id, 'kept' as merge_action, * exclude (review_id)
from review_archive anti join customer_reviews using (review_id)
union all by name
select * from fed where merge_action != 'rewritten'
union all by name
select * exclude (review_en, sentiment, review_en_summary) from fed where merge_action = 'rewritten'
