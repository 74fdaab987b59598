with texts as (
    select doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') as words from documents
), words as (
    select doc_id, unnest(words) as word, unnest(range(len(words))) as place, len(words) as n_words from texts
), windows as (
    select *, if(place + 35 <= n_words, string_agg(word, ' ') over ahead, null) as passage
    from words
    window ahead as (partition by doc_id order by place rows between current row and 34 following)
), starts as (
    select *, passage is not null and count(*) over (partition by passage) > 1 as repeats from windows
), covered as (
    select *, bool_or(repeats) over (partition by doc_id order by place rows 34 preceding) as removed from starts
)
select doc_id, count(word) as n_words, count(word) filter (removed) as n_removed,
       sha256(coalesce(string_agg(word, ' ' order by place) filter (not removed), '')) as kept_sha256
from texts left join covered using (doc_id)
group by doc_id
