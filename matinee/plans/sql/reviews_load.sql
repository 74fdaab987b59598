select
    review_id, review_date, name, email, lang, review,
    null::varchar as review_en, null::double as sentiment, null::varchar as review_en_summary, null::varchar as offer
from customer_reviews
