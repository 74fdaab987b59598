with recursive texts as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents
), words as (
    select doc_id, unnest(words) as word, unnest(range(len(words))) as place, len(words) as n_words from texts
), shingles as (
    select distinct doc_id, string_agg(word, ' ') over ahead as shingle
    from words
    window ahead as (partition by doc_id order by place rows between current row and 4 following)
    qualify place = 0 or place + 5 <= n_words
), sizes as (
    select doc_id, count(shingle) as n_shingles from texts left join shingles using (doc_id) group by doc_id
), overlapping as (
    select a.doc_id as one, b.doc_id as other, count(*) as n_shared
    from shingles a join shingles b using (shingle)
    group by all
), links as (
    select one, other
    from overlapping join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
), reach as (
    select doc_id, doc_id as reached from texts
    union
    select doc_id, other from reach join links on reached = one
)
select doc_id, n_shingles, min(reached) as component_id from reach join sizes using (doc_id) group by all
