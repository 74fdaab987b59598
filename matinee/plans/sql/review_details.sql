select
    review_id,
    name || ' (' || email || ')' as author_line,
    if(isfinite(sentiment), format('{:,.2f}', sentiment), null) as score_text,
    review_en_summary, review_en, review,
    replace(review, chr(39), repeat(chr(39), 2)) as quoted_review,
    offer is not null as has_offer
from review_archive
