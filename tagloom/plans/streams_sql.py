"""DuckDB SQL stating the final tables of the streaming jobs once all posts have arrived."""

from tagloom.plans.posts_sql import DISTINCT_POSTS, NON_WS, RAW, strip_sql

INGESTED_CORPUS_SQL = f"""
SELECT post_id, source, record_id, {RAW} AS text,
       nullif({strip_sql('label')}, '') AS label, posted_at, loaded_at
FROM {DISTINCT_POSTS}
WHERE regexp_matches({RAW}, '{NON_WS}')
"""

STREAM_LABEL_COUNTS_SQL = f"""
SELECT p.source, a.label, count(*) AS n
FROM {DISTINCT_POSTS} p LEFT JOIN label_aliases a ON {strip_sql('p.label')} = a.alias
GROUP BY p.source, a.label
"""
