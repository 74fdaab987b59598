select
    row_number() over (order by if(isfinite(sentiment), sentiment, null) nulls last, review_date, review_id) as list_no,
    review_id, sentiment, title
from titled_reviews
where offer is null and review_en is not null and review_date is not null
