"""DuckDB SQL stating what the sampling, resampling and sink jobs over posts return.

Every seeded choice uses the same MD5-derived uniform number as the jobs, so
the chosen rows themselves are comparable, not only their counts.
"""

from tagloom.functions.augment import DEFAULT_INTERJECTIONS, DEFAULT_RULES, DEFAULT_TAILS, SENTENCE_ENDINGS
from tagloom.plans.posts_sql import (
    CLEANED_POSTS_SQL,
    DISTINCT_POSTS,
    LABEL_TEXT_PAIRS_SQL,
    RAW,
    STRATIFIED_SPLIT_SQL,
    strip_sql,
    unit_hash_sql,
)


def u(salt: str, key: str) -> str:
    return unit_hash_sql(42, salt, key)


_TRAIN = f"SELECT post_id, label FROM ({STRATIFIED_SPLIT_SQL}) WHERE split = 'train'"

STRATIFIED_LIMIT_SQL = f"""
WITH rows AS ({_TRAIN}),
c AS (SELECT label, count(*) AS nc FROM rows GROUP BY label),
t AS (SELECT sum(nc) AS big_m FROM c),
q0 AS (SELECT label, nc, big_m, (20000 * nc) // big_m AS base, (20000 * nc) % big_m AS rem FROM c, t),
q1 AS (SELECT *, 20000 - sum(base) OVER () AS leftover, row_number() OVER (ORDER BY rem DESC, label) AS rr FROM q0),
q AS (SELECT label, CASE WHEN big_m <= 20000 THEN nc ELSE base + CASE WHEN rr <= leftover THEN 1 ELSE 0 END END AS quota
      FROM q1),
r AS (SELECT post_id, label,
             row_number() OVER (PARTITION BY label ORDER BY {u("limit", "post_id")}, post_id) AS rk FROM rows)
SELECT r.post_id, r.label FROM r JOIN q USING (label) WHERE rk <= quota
"""

_CAPPED = f"""
SELECT post_id, label, text FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY {u("cap", "post_id")}, post_id) AS rk
  FROM ({LABEL_TEXT_PAIRS_SQL})
) WHERE rk <= 4000
"""

OVERSAMPLE_MINORITY_SQL = f"""
WITH capped AS ({_CAPPED}),
sh AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY {u("oversample", "post_id")}, post_id) - 1 AS pos
       FROM capped),
sizes AS (SELECT label, count(*) AS nc FROM capped GROUP BY label),
slots AS (SELECT label, nc, 4000 - nc AS need, unnest(range(4000 - nc)) AS slot FROM sizes WHERE nc < 4000)
SELECT s.label, s.slot::INTEGER AS slot, sh.post_id, sh.text
FROM slots s JOIN sh ON sh.label = s.label AND sh.pos = (s.need - s.slot) % s.nc
"""

BOOTSTRAP_SAMPLE_SQL = f"""
WITH r AS (
  SELECT post_id, label, row_number() OVER (ORDER BY {u("bootstrap:order", "post_id")}, post_id) AS pos,
         count(*) OVER () AS n
  FROM {DISTINCT_POSTS}
),
d AS (SELECT pos - 1 AS draw, n FROM r),
d2 AS (SELECT draw, CAST(floor({u("bootstrap:draw", "draw")} * n) AS BIGINT) + 1 AS pos FROM d)
SELECT d2.draw, r.post_id, r.label FROM d2 JOIN r USING (pos)
"""

BALANCED_RESAMPLE_SQL = f"""
WITH t AS ({_TRAIN}),
draws AS (SELECT row_number() OVER (ORDER BY {u("resample:0:draw", "post_id")}, post_id) - 1 AS draw FROM t),
classes AS (SELECT label, nc, row_number() OVER (ORDER BY label) - 1 AS ci, count(*) OVER () AS k
            FROM (SELECT label, count(*) AS nc FROM t GROUP BY label)),
k AS (SELECT max(k) AS k FROM classes),
dc AS (SELECT draw, CAST(floor({u("resample:0:class", "draw")} * k) AS BIGINT) AS ci FROM draws, k),
dr AS (SELECT dc.draw, c.label, CAST(floor({u("resample:0:row", "dc.draw")} * c.nc) AS BIGINT) AS pos
       FROM dc JOIN classes c USING (ci)),
sh AS (SELECT post_id, label,
              row_number() OVER (PARTITION BY label ORDER BY {u("resample:0:order", "post_id")}, post_id) - 1 AS pos
       FROM t)
SELECT dr.draw, sh.post_id, sh.label FROM dr JOIN sh ON sh.label = dr.label AND sh.pos = dr.pos
"""


def one_line_sql(expr: str) -> str:
    return f"replace(replace({strip_sql(expr)}, chr(10), ' '), chr(13), ' ')"


_WITH_TEXT = f"SELECT post_id, {RAW} AS raw, label FROM {DISTINCT_POSTS} WHERE {RAW} IS NOT NULL"

WRITE_TEXT_LINES_SQL = f"SELECT {one_line_sql('raw')} AS value FROM ({_WITH_TEXT})"

CALIBRATION_SET_SQL = f"""
SELECT {one_line_sql('raw')} AS value FROM (
  SELECT raw FROM ({_WITH_TEXT}) ORDER BY {u("calibration", "post_id")}, post_id LIMIT 300
)
"""

WRITE_JSON_RECORDS_SQL = f"SELECT CAST(post_id AS VARCHAR) AS id, raw AS content, label FROM ({_WITH_TEXT})"

ASSIGN_RECORD_IDS_SQL = f"""
WITH c AS (
  SELECT post_id, any_value(raw) AS content, any_value(label) AS label, count(*) AS n
  FROM (SELECT post_id, {RAW} AS raw, label FROM posts WHERE {RAW} IS NOT NULL) GROUP BY post_id
),
e AS (SELECT post_id, content, label, unnest(range(n)) AS occ FROM c),
h AS (SELECT md5(concat_ws(':', '42', 'record-id', CAST(post_id AS VARCHAR), CAST(occ AS VARCHAR))) AS h, content, label
      FROM e)
SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-'
       || substr(h, 21, 12) AS id, content, label
FROM h
"""


def augment_sql(src: str, keys: list[str], carry: tuple[str, ...] = (), max_chars: int = 256) -> str:
    """The augmentation edits over ``src`` rows (a ``text`` column), keyed by ``keys``, as DuckDB steps.

    ``carry`` columns pass through beside the keys.
    """
    def draw(salt: str) -> str:
        parts = ", ".join(f"CAST({k} AS VARCHAR)" for k in keys)
        return (
            f"(('0x' || substr(md5(concat_ws(':', '42', 'augment:{salt}', {parts})), 1, 13))::BIGINT"
            " / 4503599627370496.0)"
        )

    def pick(options, salt: str) -> str:
        lst = "[" + ", ".join(f"'{o}'" for o in options) + "]"
        return f"{lst}[least(CAST(floor({draw(salt)} * {len(options)}) AS INTEGER), {len(options) - 1}) + 1]"

    cols = ", ".join([*keys, *carry])
    steps = [f"s0 AS (SELECT {cols}, text AS s FROM ({src}))"]
    for i, (key, choices) in enumerate(DEFAULT_RULES):
        pos = f"instr(s, '{key}')"
        steps.append(
            f"s{i + 1} AS (SELECT {cols}, CASE WHEN {pos} > 0 AND {draw(f'rule{i}')} < 0.5 "
            f"THEN substr(s, 1, {pos} - 1) || {pick(choices, f'rule{i}:pick')} || substr(s, {pos} + {len(key)}) "
            f"ELSE s END AS s FROM s{i})"
        )
    n = len(DEFAULT_RULES)
    ends = " OR ".join(f"ends_with(s, '{e}')" for e in SENTENCE_ENDINGS)
    steps.append(
        f"s{n + 1} AS (SELECT {cols}, CASE WHEN length(s) <= {max_chars} AND NOT ({ends}) AND {draw('tail')} < 0.4 "
        f"THEN s || {pick(DEFAULT_TAILS, 'tail:pick')} ELSE s END AS s FROM s{n})"
    )
    chars = "".join(DEFAULT_INTERJECTIONS)
    pat = f"(?s)^(.*?)([{chars}])(.*)$"
    times = f"2 + least(CAST(floor({draw('stretch:times')} * 2) AS INTEGER), 1)"
    stretched = (
        f"regexp_extract(s, '{pat}', 1) || repeat(regexp_extract(s, '{pat}', 2), {times}) || regexp_extract(s, '{pat}', 3)"
    )
    steps.append(
        f"s{n + 2} AS (SELECT {cols}, CASE WHEN regexp_matches(s, '[{chars}]') AND {draw('stretch')} < 0.3 "
        f"THEN {stretched} ELSE s END AS s FROM s{n + 1})"
    )
    return "WITH " + ",\n".join(steps) + f"\nSELECT {cols}, substr(s, 1, {max_chars}) AS text FROM s{n + 2}"


AUGMENT_TEXT_SQL = augment_sql(f"SELECT post_id, text FROM ({CLEANED_POSTS_SQL})", ["post_id"])

AUGMENT_MINORITY_SQL = augment_sql(
    f"""
    WITH capped AS ({_CAPPED}),
    sh AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY {u("augment", "post_id")}, post_id) - 1 AS pos
           FROM capped),
    sizes AS (SELECT label, count(*) AS nc FROM capped GROUP BY label),
    slots AS (SELECT label, nc, unnest(range(least(1000, 4000 - nc))) AS slot FROM sizes WHERE nc < 4000)
    SELECT s.label, CAST(s.slot AS INTEGER) AS slot, sh.post_id, sh.text
    FROM slots s JOIN sh ON sh.label = s.label AND sh.pos = s.slot % s.nc
    """,
    ["label", "slot"],
    carry=("post_id",),
)
