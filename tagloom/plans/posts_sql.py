"""DuckDB SQL stating what the posts jobs return, used to test them.

Each constant runs over the tables registered as views under their own names.
Seeded choices use the same MD5-derived uniform number as the jobs, so even
the sampled rows are comparable.
"""

# The 29-character whitespace class and its complement, in RE2 syntax.
WS = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
NON_WS = r"[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

DISTINCT_POSTS = "(SELECT DISTINCT ON (post_id) * FROM posts)"


def clean_sql(expr: str) -> str:
    """clean_text as a DuckDB expression."""
    s = f"regexp_replace({expr}, 'https?://{NON_WS}+|www\\.{NON_WS}+', ' ', 'g')"
    s = f"regexp_replace({s}, '@{NON_WS}+', ' ', 'g')"
    s = f"regexp_replace({s}, '#([^#]+)#', '\\1', 'g')"
    s = f"replace(replace({s}, '转发微博', ' '), '来自', ' ')"
    return f"trim(regexp_replace({s}, '{WS}+', ' ', 'g'), ' ')"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def unit_hash_sql(seed, salt: str, key: str) -> str:
    """The jobs' seeded uniform number in [0, 1)."""
    return (
        f"(('0x' || substr(md5(concat_ws(':', '{seed}', '{salt}', CAST({key} AS VARCHAR))), 1, 13))::BIGINT"
        " / 4503599627370496.0)"
    )


RAW = "coalesce(content, text)"

CLEANED_POSTS_SQL = f"""
SELECT post_id, {clean_sql(RAW)} AS text
FROM {DISTINCT_POSTS} WHERE {RAW} IS NOT NULL
"""

BLANK_FREE_POSTS_SQL = f"""
SELECT post_id, {strip_sql(RAW)} AS text
FROM {DISTINCT_POSTS} WHERE regexp_matches({RAW}, '{NON_WS}')
"""

MIN_LENGTH_POSTS_SQL = f"""
SELECT post_id, text FROM ({CLEANED_POSTS_SQL}) WHERE length(text) >= 2
"""

TRUNCATED_POSTS_SQL = f"""
SELECT post_id, substring(text, 1, 256) AS text FROM ({CLEANED_POSTS_SQL})
"""

LABELLED_POSTS_SQL = f"""
SELECT post_id, label FROM {DISTINCT_POSTS} WHERE label IS NOT NULL AND label <> 'None'
"""

JSON_CORPUS_ROWS_SQL = f"""
SELECT post_id, source, {RAW} AS text, label FROM posts WHERE {RAW} IS NOT NULL
"""

NORMALIZED_POSTS_SQL = f"""
SELECT p.post_id, a.label
FROM {DISTINCT_POSTS} p JOIN label_aliases a ON {strip_sql("p.label")} = a.alias
"""

DEDUPLICATED_TEXTS_SQL = f"""
WITH c AS (
  SELECT post_id, source, {clean_sql(RAW)} AS text, label FROM posts WHERE {RAW} IS NOT NULL
)
SELECT source, text, min(post_id) AS post_id, arg_min_null(label, post_id) AS label
FROM c WHERE text <> '' GROUP BY source, text
"""

LABEL_TEXT_PAIRS_SQL = f"""
WITH c AS (
  SELECT post_id, {clean_sql(RAW)} AS text, label FROM posts WHERE {RAW} IS NOT NULL
)
SELECT a.label, c.text, min(c.post_id) AS post_id
FROM c JOIN label_aliases a ON {strip_sql("c.label")} = a.alias
WHERE c.text <> '' GROUP BY a.label, c.text
"""

LABEL_DICTIONARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id, label
FROM (SELECT DISTINCT label FROM ({NORMALIZED_POSTS_SQL}))
"""

TRAINING_ROWS_SQL = f"""
SELECT p.post_id, a.label
FROM {DISTINCT_POSTS} p JOIN label_aliases a ON {strip_sql("p.label")} = a.alias
WHERE contains(p.source, '_train-')
"""

_CLASS_COUNTS = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
c AS (SELECT label, count(*) AS n FROM t GROUP BY label),
s AS (SELECT sum(n) AS big_n, count(*) AS k FROM c)
"""

BALANCED_WEIGHTS_SQL = _CLASS_COUNTS + "SELECT label, n, big_n / (k * n) AS weight FROM c, s"

FOCAL_WEIGHTS_SQL = (
    _CLASS_COUNTS
    + ", w AS (SELECT label, n, big_n / (k * n) AS w FROM c, s) SELECT label, n, w / avg(w) OVER () AS alpha FROM w"
)

SMOOTHED_WEIGHTS_SQL = (
    _CLASS_COUNTS
    + ", w AS (SELECT label, n, (big_n + 0.05 * k) / (n + 0.05) AS w FROM c, s)"
    + " SELECT label, n, w / avg(w) OVER () AS weight FROM w"
)

PRIOR_BIAS_SQL = _CLASS_COUNTS + "SELECT label, n, -ln(least(greatest(n / big_n, 1e-12), 1.0)) AS bias FROM c, s"

RANDOM_SPLIT_SQL = f"""
WITH r AS (
  SELECT post_id, label, row_number() OVER (ORDER BY {unit_hash_sql(42, "split", "post_id")}, post_id) AS rk,
         count(*) OVER () AS n
  FROM ({LABEL_TEXT_PAIRS_SQL})
)
SELECT post_id, label, CASE WHEN rk <= floor(n * 0.8) THEN 'train' ELSE 'dev' END AS split FROM r
"""

STRATIFIED_SPLIT_SQL = f"""
WITH rows AS (SELECT post_id, label FROM ({LABEL_TEXT_PAIRS_SQL})),
c AS (SELECT label, count(*) AS nc FROM rows GROUP BY label),
t AS (SELECT sum(nc) AS big_n, CAST(ceil(sum(nc) * 0.2) AS BIGINT) AS tt FROM c),
q0 AS (SELECT label, nc, big_n, tt, (tt * nc) // big_n AS base, (tt * nc) % big_n AS rem FROM c, t),
q1 AS (SELECT *, tt - sum(base) OVER () AS leftover,
              row_number() OVER (ORDER BY rem DESC, label) AS rr FROM q0),
q AS (SELECT label, base + CASE WHEN rr <= leftover THEN 1 ELSE 0 END AS quota FROM q1),
r AS (SELECT post_id, label,
             row_number() OVER (PARTITION BY label ORDER BY {unit_hash_sql(42, "stratify", "post_id")}, post_id) AS rk
      FROM rows)
SELECT r.post_id, r.label, CASE WHEN rk <= quota THEN 'validation' ELSE 'train' END AS split
FROM r JOIN q USING (label)
"""

CAP_PER_CLASS_SQL = f"""
SELECT post_id, label FROM (
  SELECT post_id, label,
         row_number() OVER (PARTITION BY label ORDER BY {unit_hash_sql(42, "cap", "post_id")}, post_id) AS rk
  FROM ({LABEL_TEXT_PAIRS_SQL})
) WHERE rk <= 4000
"""

SAMPLE_N_SQL = f"""
SELECT post_id, label FROM ({LABELLED_POSTS_SQL})
ORDER BY {unit_hash_sql(42, "sample", "post_id")}, post_id LIMIT 1000
"""

HEAD_PER_SPLIT_SQL = f"""
WITH p AS (
  SELECT post_id, label, {RAW} AS text,
         CASE WHEN contains(source, '_train-') THEN 'train'
              WHEN contains(source, '_dev-') THEN 'dev'
              WHEN contains(source, '_test_labeled-') THEN 'test' END AS split
  FROM {DISTINCT_POSTS}
)
SELECT split, CAST(rk AS INTEGER) AS rank, post_id, label, text FROM (
  SELECT *, row_number() OVER (PARTITION BY split ORDER BY post_id) AS rk FROM p WHERE split IS NOT NULL
) WHERE rk <= 3
"""

HEAD_LABEL_COUNTS_SQL = f"""
SELECT split, label, count(*) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY split ORDER BY post_id) AS rk
  FROM (
    SELECT post_id, label,
           CASE WHEN contains(source, '_train-') THEN 'train'
                WHEN contains(source, '_dev-') THEN 'dev'
                WHEN contains(source, '_test_labeled-') THEN 'test' END AS split
    FROM {DISTINCT_POSTS}
  ) WHERE split IS NOT NULL
) WHERE rk <= 100 GROUP BY split, label
"""
