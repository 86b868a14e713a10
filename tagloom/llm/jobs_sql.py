"""DuckDB statements for the corpus operators that SQL can express."""

# Every address against every rule; the longest rule that fits wins.
JUDGED_PAGES_SQL = r"""
with rules(host, path, verdict) as (
    values ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts as (
    select page_id, regexp_extract(coalesce(url, ''), '(?s)^.*?://([^/?#]*)([^?#]*)', ['host', 'path']) as p from pages
), places as (
    select page_id, translate(p.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host, p.path as path from parts
)
select
    p.page_id, p.host, p.path,
    (select max_by(r.host || r.path, length(r.host || r.path)) from rules r where ('.' || p.host).ends_with('.' || r.host) and p.path.starts_with(r.path)) as rule,
    coalesce((select max_by(r.verdict, length(r.host || r.path)) from rules r where ('.' || p.host).ends_with('.' || r.host) and p.path.starts_with(r.path)), 'allow') as verdict
from places p
"""

# Shares of every source for every term of its language, terms that it lacks included.
SOURCE_DIVERGENCE_SQL = r"""
with docs as (
    select doc_id, coalesce(lang, '') as lang, coalesce(source, '') as source,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms,
        row_number() over () as row_no
    from documents
), words as (
    select lang, source, row_no, unnest(terms) as term from docs
), kept as (
    select lang, term, count(*) as n from words group by all having count(distinct row_no) >= 10
), langs as (
    select lang, count(*) as v, sum(n) as total from kept group by lang
), found as (
    select lang, source, term, count(*) as n from words join kept using (lang, term) group by all
), sources as (
    select lang, source, coalesce(sum(n), 0) as total from (select distinct lang, source from docs) left join found using (lang, source) group by all
), shares as (
    select s.lang, s.source, k.term, coalesce(f.n, 0) as n, 1 + 1000000000::hugeint * (coalesce(f.n, 0) + 2) // (s.total + 2 * l.v) as p,
        1 + 1000000000::hugeint * (k.n + 2) // (l.total + 2 * l.v) as q
    from sources s join kept k using (lang) join langs l using (lang) left join found f on f.lang = s.lang and f.source = s.source and f.term = k.term
), pairs as (
    select a.lang, a.source, b.source as item, coalesce(sum(d.value), 0) as value
    from sources a join sources b on a.lang = b.lang and a.source <> b.source
    left join (
        select x.lang, x.source, y.source as item, (x.p - y.p) * (x.p - y.p) // (x.p + y.p) as value
        from shares x join shares y on x.lang = y.lang and x.term = y.term and x.source <> y.source
    ) d on d.lang = a.lang and d.source = a.source and d.item = b.source
    group by all
), terms as (
    select lang, source, term as item, (p - q) * (p - q) // (p + q) as value from shares where n > 0 and p > q
), parts as (
    select lang, source, 'pair' as part, item, value from pairs union all select lang, source, 'term', item, value from terms
)
select lang, source, part, item, value::bigint as value, row_number() over (partition by lang, source, part order by value desc, item)::int as rank
from parts qualify part = 'pair' or rank <= 10
"""
