"""DuckDB SQL stating what the evaluation jobs return, used to test them."""

from tagloom.plans.posts_sql import DISTINCT_POSTS, clean_sql, strip_sql, unit_hash_sql

FP32, INT8, HEAD, ENCODER, LEGACY = 9301, 9302, 9401, 9601, 9501


def scores_sql(where: str = "TRUE") -> str:
    """Scores of the model's width with the model's labels and run."""
    return f"""
SELECT s.model_id, m.run_id, m.epoch, m.kind, s.post_id, s.logits, m.labels
FROM scores s JOIN models m USING (model_id)
WHERE s.logits IS NOT NULL AND len(s.logits) = len(m.labels) AND {where}
"""


def predictions_sql(src: str) -> str:
    """Softmax, first-maximum prediction, confidence, margin and entropy of ``src`` rows."""
    return f"""
SELECT *, list_max(probs) AS conf,
       list_sort(probs, 'DESC')[1] - list_sort(probs, 'DESC')[2] AS margin,
       -list_sum(list_transform(probs, lambda q: greatest(least(q, 1.0), 1e-8) * ln(greatest(least(q, 1.0), 1e-8))))
         AS entropy
FROM (
  SELECT *, list_transform(e, lambda x: x / list_sum(e)) AS probs
  FROM (
    SELECT *, list_position(logits, list_max(logits)) - 1 AS pred_id,
           labels[list_position(logits, list_max(logits))] AS pred_label,
           list_transform(logits, lambda x: exp(x - list_max(logits))) AS e
    FROM ({src})
  )
)
"""


NORMALIZED = f"""
SELECT p.post_id, a.label FROM {DISTINCT_POSTS} p JOIN label_aliases a ON {strip_sql('p.label')} = a.alias
"""


def labelled_sql(where: str = "TRUE") -> str:
    src = f"""
SELECT s.*, n.label, list_position(s.labels, n.label) - 1 AS y
FROM ({scores_sql(where)}) s JOIN ({NORMALIZED}) n USING (post_id)
WHERE list_contains(s.labels, n.label)
"""
    return predictions_sql(src)


def report_sql(pred: str, by: list[str]) -> str:
    """Per (group, label): support, predicted, tp, precision, recall, f1 over the union of labels."""
    g = ", ".join(by)
    gp = (g + ", ") if by else ""
    on = " AND ".join([f"l.{c} IS NOT DISTINCT FROM x.{c}" for c in by] + ["l.label = x.label"])
    return f"""
WITH p AS ({pred}),
c AS (SELECT {gp}label, pred_label, count(*) AS n FROM p GROUP BY ALL),
lab AS (SELECT {gp}label FROM c UNION SELECT {gp}pred_label FROM c),
t AS (SELECT {gp}label, sum(n) AS support FROM c GROUP BY ALL),
q AS (SELECT {gp}pred_label AS label, sum(n) AS predicted FROM c GROUP BY ALL),
k AS (SELECT {gp}label, sum(n) AS tp FROM c WHERE label = pred_label GROUP BY ALL),
r AS (
  SELECT l.*, coalesce((SELECT support FROM t x WHERE {on}), 0) AS support,
         coalesce((SELECT predicted FROM q x WHERE {on}), 0) AS predicted,
         coalesce((SELECT tp FROM k x WHERE {on}), 0) AS tp
  FROM lab l
),
r2 AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
            CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM r
)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r2
"""


def summary_sql(report: str, by: list[str]) -> str:
    gp = (", ".join(by) + ", ") if by else ""
    return f"""
SELECT {gp}sum(support)::BIGINT AS n, (sum(support) - sum(tp))::BIGINT AS errors,
       sum(tp) / sum(support) AS accuracy, avg(f1) AS macro_f1, sum(f1 * support) / sum(support) AS weighted_f1
FROM ({report}) GROUP BY ALL
"""


PREDICT_LABEL_SQL = f"""
SELECT post_id, pred_id, pred_label, conf, margin, entropy,
       CASE WHEN conf >= 0.8 THEN 'very high' WHEN conf >= 0.6 THEN 'high' WHEN conf >= 0.4 THEN 'medium'
            ELSE 'low' END AS band, map(labels, probs) AS probs_by_label
FROM ({predictions_sql(scores_sql(f"s.model_id = {FP32}"))})
"""

SCORE_LINEAR_SQL = f"""
WITH h AS (SELECT head_weights, head_bias, labels FROM models WHERE model_id = {HEAD}),
z AS (
  SELECT v.post_id, h.labels,
         list_transform(range(1, len(h.head_bias) + 1), lambda k:
           h.head_bias[k] + list_sum(list_transform(range(1, len(v.vec) + 1), lambda j:
             h.head_weights[k][j] * v.vec[j]::DOUBLE))) AS logits
  FROM sentence_vectors v, h
  WHERE v.model_id = {ENCODER} AND len(v.vec) = len(h.head_weights[1])
)
SELECT post_id, logits, pred_label, conf FROM ({predictions_sql('SELECT * FROM z')})
"""

_CHECKPOINTS = ["model_id", "run_id", "epoch"]

CLASSIFICATION_METRICS_SQL = summary_sql(report_sql(labelled_sql("m.kind = 'checkpoint'"), _CHECKPOINTS), _CHECKPOINTS)

SELECT_BEST_MODEL_SQL = f"""
SELECT run_id, model_id, epoch, n, accuracy, macro_f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY macro_f1 DESC, epoch) AS r
  FROM ({CLASSIFICATION_METRICS_SQL}) WHERE epoch IS NOT NULL
) WHERE r = 1
"""

_FP32_REPORT = report_sql(labelled_sql(f"s.model_id = {FP32}"), [])

CLASSIFICATION_REPORT_SQL = f"""
WITH r AS ({_FP32_REPORT})
SELECT label, round(precision, 4) AS precision, round(recall, 4) AS recall, round(f1, 4) AS f1, support::BIGINT AS support
FROM r
UNION ALL SELECT 'accuracy', NULL, NULL, round(sum(tp) / sum(support), 4), sum(support)::BIGINT FROM r
UNION ALL SELECT 'macro avg', round(avg(precision), 4), round(avg(recall), 4), round(avg(f1), 4), sum(support)::BIGINT FROM r
UNION ALL SELECT 'weighted avg', round(sum(precision * support) / sum(support), 4),
  round(sum(recall * support) / sum(support), 4), round(sum(f1 * support) / sum(support), 4), sum(support)::BIGINT FROM r
"""

_FP32_COUNTS = f"""
SELECT label, pred_label, count(*) AS n, min(post_id) AS first_row
FROM ({labelled_sql(f"s.model_id = {FP32}")}) GROUP BY ALL
"""

CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_FP32_COUNTS}), lab AS (SELECT label FROM c UNION SELECT pred_label FROM c)
SELECT a.label, b.label AS pred_label, coalesce(c.n, 0)::BIGINT AS n
FROM lab a, lab b LEFT JOIN c ON c.label = a.label AND c.pred_label = b.label
"""

TOP_CONFUSIONS_SQL = f"""
WITH e AS (SELECT * FROM ({_FP32_COUNTS}) WHERE label <> pred_label)
SELECT rank::INT AS rank, label, pred_label, n, total::BIGINT AS total_errors FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, first_row) AS rank, sum(n) OVER () AS total FROM e
) WHERE rank <= 5
"""

CROSS_ENTROPY_SQL = f"""
SELECT model_id, count(*) AS n,
       avg(list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))) - logits[y + 1])
         AS cross_entropy
FROM ({labelled_sql()}) GROUP BY model_id
"""

_TRAIN_ROWS = f"""
SELECT p.post_id, a.label FROM (SELECT DISTINCT ON (post_id) post_id, source, label FROM posts) p
JOIN label_aliases a ON {strip_sql('p.label')} = a.alias WHERE p.source LIKE '%\\_train-%' ESCAPE '\\'
"""

FOCAL_LOSS_SQL = f"""
WITH c AS (SELECT label, count(*) AS n FROM ({_TRAIN_ROWS}) GROUP BY label),
w AS (SELECT label, (SELECT sum(n) FROM c) / ((SELECT count(*) FROM c) * n) AS w FROM c),
a AS (SELECT label, w / (SELECT avg(w) FROM w) AS alpha FROM w),
p AS (SELECT l.*, a.alpha, least(greatest(l.probs[l.y + 1], 1e-6), 1.0) AS pt FROM ({labelled_sql()}) l JOIN a USING (label))
SELECT model_id, count(*) AS n, avg(alpha * pow(1 - pt, 2.0) * -ln(least(greatest(probs[y + 1], 1e-300), 1.0))) AS focal_loss FROM p GROUP BY model_id
"""

PREDICTION_EXAMPLES_SQL = f"""
SELECT l.post_id, substring({clean_sql('coalesce(p.content, p.text)')}, 1, 50) AS snippet, l.label, l.pred_label,
       l.label = l.pred_label AS correct
FROM ({labelled_sql(f"s.model_id = {FP32}")}) l JOIN {DISTINCT_POSTS} p USING (post_id)
ORDER BY l.post_id LIMIT 10
"""

COMPARE_MODELS_SQL = f"""
SELECT a.post_id, a.pred_label AS pred_a, a.conf AS conf_a, b.pred_label AS pred_b, b.conf AS conf_b,
       a.pred_label = b.pred_label AS agree,
       CASE WHEN a.pred_label <> b.pred_label THEN abs(a.conf - b.conf) END AS conf_gap
FROM ({predictions_sql(scores_sql(f"s.model_id = {FP32}"))}) a
JOIN ({predictions_sql(scores_sql(f"s.model_id = {INT8}"))}) b USING (post_id)
"""

ADJUST_LOGITS_SQL = f"""
WITH c AS (SELECT label, count(*) AS n FROM ({_TRAIN_ROWS}) GROUP BY label),
b AS (SELECT label, -1.0 * ln(least(greatest(n / (SELECT sum(n) FROM c), 1e-12), 1.0)) AS bias FROM c),
s AS ({scores_sql(f"s.model_id = {FP32}")}),
u AS (SELECT post_id, labels, logits, unnest(range(1, len(labels) + 1)) AS k FROM s),
z AS (SELECT u.post_id, u.k, u.labels[u.k] AS label, u.logits[u.k] AS z,
             u.logits[u.k] + coalesce(b.bias, 0.0) AS zb
      FROM u LEFT JOIN b ON b.label = u.labels[u.k])
SELECT post_id, arg_max(label, (z, -k)) AS pred_label, arg_max(label, (zb, -k)) AS adjusted_pred_label
FROM z GROUP BY post_id
"""

AUTO_LABEL_SQL = f"""
SELECT p.post_id, p.pred_label AS label, p.conf
FROM ({predictions_sql(scores_sql(f"s.model_id = {FP32}"))}) p
JOIN (SELECT DISTINCT ON (post_id) post_id, source FROM posts) d USING (post_id)
WHERE d.source LIKE 'crawl/%' AND p.conf >= 0.5
"""

_REVIEWED_ANSWERS = f"""
SELECT post_id, {strip_sql('arg_max_null(new_label, (reviewed_at, review_id))')} AS answer
FROM reviews GROUP BY post_id
"""

APPLY_REVIEW_SQL = f"""
WITH p AS (
  SELECT d.post_id, a.label FROM {DISTINCT_POSTS} d LEFT JOIN label_aliases a ON {strip_sql('d.label')} = a.alias
),
r AS (SELECT *, answer IN ('angry', 'fear', 'happy', 'neutral', 'sad', 'surprise') AS known FROM ({_REVIEWED_ANSWERS}))
SELECT p.post_id,
  CASE WHEN r.known AND r.answer IS DISTINCT FROM p.label THEN r.answer ELSE p.label END AS label,
  CASE WHEN r.post_id IS NULL THEN 'unreviewed'
       WHEN r.known AND r.answer = p.label THEN 'confirmed'
       WHEN r.known THEN 'relabelled'
       WHEN r.answer IS NULL OR r.answer = '' OR r.answer = 'skip' THEN 'kept'
       WHEN r.answer = 'uncertain' THEN 'held_out'
       ELSE 'rejected' END AS status
FROM p LEFT JOIN r USING (post_id)
"""

LABEL_SET_DIFF_SQL = f"""
WITH e AS (SELECT unnest(labels) AS label FROM models WHERE model_id = {LEGACY}),
h AS (SELECT DISTINCT label FROM ({_TRAIN_ROWS}))
(SELECT label, 'missing' AS status FROM e EXCEPT SELECT label, 'missing' FROM h)
UNION ALL
(SELECT label, 'unexpected' AS status FROM h EXCEPT SELECT label, 'unexpected' FROM e)
"""

FILTER_KNOWN_LABELS_SQL = f"""
WITH k AS (SELECT unnest(labels) AS label FROM models WHERE model_id = {FP32}),
p AS (SELECT post_id, {strip_sql('label')} AS label FROM {DISTINCT_POSTS})
SELECT post_id, label, coalesce(label IN (SELECT label FROM k), FALSE) AS known FROM p
"""

ENCODE_LABELS_SQL = f"""
WITH t AS ({_TRAIN_ROWS}),
d AS (SELECT label, (row_number() OVER (ORDER BY label::BLOB) - 1)::INT AS label_id FROM (SELECT DISTINCT label FROM t))
SELECT t.post_id, t.label, d.label_id FROM t JOIN d USING (label)
"""

EVALUATE_MODEL_SQL = f"""
WITH t AS (
  SELECT p.post_id, a.label FROM (SELECT DISTINCT ON (post_id) post_id, source, label FROM posts) p
  JOIN label_aliases a ON {strip_sql('p.label')} = a.alias WHERE p.source LIKE '%\\_test\\_labeled-%' ESCAPE '\\'
),
s AS (
  SELECT s.*, t.label FROM ({scores_sql(f"s.model_id = {FP32}")}) s JOIN t USING (post_id)
  WHERE list_contains(s.labels, t.label)
),
picked AS (SELECT * FROM s ORDER BY {unit_hash_sql(42, 'evaluate', 'post_id')}, post_id LIMIT 1000)
SELECT n, errors, accuracy, macro_f1, weighted_f1
FROM ({summary_sql(report_sql(predictions_sql('SELECT * FROM picked'), []), [])})
"""


def _softmax_sql(z: str) -> str:
    return (
        f"list_transform({z}, lambda x: exp(x - list_max({z})) / "
        f"list_sum(list_transform({z}, lambda y: exp(y - list_max({z})))))"
    )


SCORE_PARITY_SQL = f"""
WITH b AS (SELECT post_id, logits AS zb FROM scores WHERE model_id = {INT8}),
a AS (SELECT post_id, logits AS za FROM scores WHERE model_id = {FP32}),
j AS (
  SELECT b.post_id, a.za, b.zb, coalesce(a.za IS NOT NULL AND b.zb IS NOT NULL AND len(a.za) = len(b.zb), FALSE) AS m
  FROM b LEFT JOIN a USING (post_id)
),
g AS (
  SELECT m,
    CASE WHEN m THEN list_position(za, list_max(za)) = list_position(zb, list_max(zb)) END AS same,
    CASE WHEN m THEN list_max(list_transform(range(1, len(za) + 1), lambda i: abs(za[i] - zb[i]))) END AS lg,
    CASE WHEN m THEN list_max(list_transform(range(1, len(za) + 1),
      lambda i: abs({_softmax_sql('za')}[i] - {_softmax_sql('zb')}[i]))) END AS pg
  FROM j
),
s AS (
  SELECT count(*) FILTER (WHERE m) AS matched, count(*) FILTER (WHERE NOT m) AS unmatched,
         coalesce(bool_and(same) FILTER (WHERE m), TRUE) AS all_same, max(lg) AS max_logit_gap, max(pg) AS max_prob_gap
  FROM g
)
SELECT matched, unmatched, all_same AND unmatched = 0 AS top1_match, max_logit_gap, max_prob_gap,
       coalesce(max_logit_gap < 1e-4, TRUE) AND unmatched = 0 AS logit_ok,
       coalesce(max_prob_gap < 1e-4, TRUE) AND unmatched = 0 AS prob_ok
FROM s
"""

_HARD = f"""
SELECT l.post_id, {clean_sql('coalesce(p.content, p.text)')} AS text, l.label, l.pred_label, l.conf, l.margin,
       l.entropy, round((1 - l.margin) + l.entropy, 9) AS score
FROM ({labelled_sql(f"s.model_id = {FP32}")}) l JOIN {DISTINCT_POSTS} p USING (post_id)
WHERE l.pred_label <> l.label OR l.margin < 0.2
"""

MINE_HARD_EXAMPLES_SQL = f"SELECT * FROM ({_HARD}) ORDER BY score DESC, post_id LIMIT 2000"

REVIEW_QUEUE_SQL = f"""
SELECT row_number() OVER (ORDER BY score DESC, post_id) AS id, post_id, text, label, pred_label, conf, margin,
       entropy, '' AS new_label
FROM ({MINE_HARD_EXAMPLES_SQL})
"""

REVIEW_LABEL_OPTIONS_SQL = f"""
WITH o AS (SELECT label AS option FROM ({MINE_HARD_EXAMPLES_SQL}) UNION SELECT pred_label FROM ({MINE_HARD_EXAMPLES_SQL}))
SELECT CAST(row_number() OVER (ORDER BY option) AS INTEGER) AS position, option FROM o WHERE option IS NOT NULL
UNION ALL SELECT CAST((SELECT count(*) FROM o WHERE option IS NOT NULL) + 1 AS INTEGER), 'skip'
UNION ALL SELECT CAST((SELECT count(*) FROM o WHERE option IS NOT NULL) + 2 AS INTEGER), 'uncertain'
"""
