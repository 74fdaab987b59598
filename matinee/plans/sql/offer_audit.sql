with found as (
    select
        review_id,
        regexp_extract_all(offer, '<([A-Za-z0-9]+)>', 1) as codes,
        regexp_extract_all(offer, '([0-9]+)%', 1) as discounts,
        floor(epoch(review_date))::bigint as seconds,
        if(sentiment > 0 and not isnan(sentiment), 10, 25) as expected_percent
    from review_archive
    where offer is not null
)
select
    review_id,
    len(codes)::int as n_codes,
    codes[1] as offer_code,
    coalesce(len(codes) = 1 and regexp_full_match(codes[1], '.{1,4}' || seconds), false) as code_ok,
    len(discounts)::int as n_discounts,
    expected_percent,
    discounts = [expected_percent::varchar] as discount_ok
from found
