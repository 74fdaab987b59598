with terms as (select source_lang, source_term as word from glossary where target_lang = 'en'),
used as (
    select review_id, lang as source_lang, lower(unnest(regexp_extract_all(review, '[\p{L}\p{M}]+'))) as word
    from customer_reviews
    where lang in (select source_lang from terms)
)
select
    source_lang,
    (row_number() over (partition by source_lang order by count(distinct review_id) desc, word))::int as word_rank,
    word,
    count(distinct review_id) as n_texts
from used anti join terms using (source_lang, word)
group by source_lang, word
qualify word_rank <= 25
