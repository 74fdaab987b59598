select reviews.review_id, name, if(edit_id is null, reviews.offer, latest.offer) as offer, edit_id
from review_archive as reviews
left join (
    from offer_edits qualify row_number() over (partition by name order by edited_at desc, edit_id desc) = 1
) as latest using (name)
