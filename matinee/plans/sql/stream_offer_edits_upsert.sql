with latest as (
    select *, count(distinct edit_id) over (partition by review_id) as n_edits
    from offer_edits
    qualify row_number() over (partition by review_id order by edited_at desc, edit_id desc) = 1
)
select
    review_id, if(edit_id is null, reviews.offer, latest.offer) as offer, edit_id, edited_at,
    coalesce(n_edits, 0) as n_edits
from review_archive as reviews left join latest using (review_id)
