"""Evaluation and review jobs against their DuckDB statements, over sf0.01 and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagloom.plans import evaluation as J
from tagloom.plans import evaluation_sql as S
from tagloom.plans.scoring import export_parity, mine_hard_examples

from .conftest import assert_same_rows, tables_dir

CASES = [
    (J.predicted_labels, S.PREDICT_LABEL_SQL),
    (J.linear_scores, S.SCORE_LINEAR_SQL),
    (J.adjusted_predictions, S.ADJUST_LOGITS_SQL),
    (J.checkpoint_metrics, S.CLASSIFICATION_METRICS_SQL),
    (J.best_checkpoints, S.SELECT_BEST_MODEL_SQL),
    (J.export_report, S.CLASSIFICATION_REPORT_SQL),
    (J.export_confusion_matrix, S.CONFUSION_MATRIX_SQL),
    (J.export_top_confusions, S.TOP_CONFUSIONS_SQL),
    (J.model_cross_entropy, S.CROSS_ENTROPY_SQL),
    (J.model_focal_loss, S.FOCAL_LOSS_SQL),
    (J.export_examples, S.PREDICTION_EXAMPLES_SQL),
    (J.export_agreement, S.COMPARE_MODELS_SQL),
    (J.evaluation_summary, S.EVALUATE_MODEL_SQL),
    (J.auto_labelled, S.AUTO_LABEL_SQL),
    (J.reviewed_labels, S.APPLY_REVIEW_SQL),
    (J.legacy_label_diff, S.LABEL_SET_DIFF_SQL),
    (J.known_label_rows, S.FILTER_KNOWN_LABELS_SQL),
    (J.encoded_labels, S.ENCODE_LABELS_SQL),
    (J.review_sheet, S.REVIEW_QUEUE_SQL),
    (J.review_options, S.REVIEW_LABEL_OPTIONS_SQL),
    (mine_hard_examples, S.MINE_HARD_EXAMPLES_SQL),
    (export_parity, S.SCORE_PARITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, tables_dir(scale)), sql, scale)


def test_review_sheet_numbers_the_hard_examples(spark):
    d = tables_dir("sf0.01")
    hard = mine_hard_examples(spark, d).orderBy(F.desc("score"), "post_id").collect()
    sheet = J.review_sheet(spark, d).orderBy("id").collect()
    assert [r["post_id"] for r in sheet] == [r["post_id"] for r in hard]
    assert [r["id"] for r in sheet] == list(range(1, len(hard) + 1))
    assert {r["new_label"] for r in sheet} == {""}
    opts = [r["option"] for r in J.review_options(spark, d).orderBy("position").collect()]
    names = sorted({r["label"] for r in hard} | {r["pred_label"] for r in hard}, key=lambda x: x.encode())
    assert opts == [*names, "skip", "uncertain"]


def test_encode_labels_fails_on_unknown_label(spark):
    from tagloom.operators.labels import encode_labels

    rows = spark.createDataFrame([(1, "a"), (2, "b")], "post_id long, label string")
    d = spark.createDataFrame([(0, "a")], "label_id int, label string")
    with pytest.raises(Exception, match="label not in dictionary"):
        encode_labels(rows, d).collect()


def test_evaluation_writes_its_tables(spark):
    import os
    import tempfile

    out = os.path.join(tempfile.mkdtemp(prefix="evaluation-"), "run")
    summary = J.evaluation_summary(spark, tables_dir("sf0.01"), out_dir=out).first()
    report = spark.read.json(os.path.join(out, "report")).collect()
    matrix = spark.read.json(os.path.join(out, "confusion_matrix")).collect()
    top = spark.read.json(os.path.join(out, "top_confusions")).collect()
    examples = spark.read.json(os.path.join(out, "examples")).collect()
    assert sum(r["n"] for r in matrix) == summary["n"]
    assert {r["label"] for r in report} >= {"accuracy", "macro avg", "weighted avg"}
    assert all(r["total_errors"] == summary["errors"] for r in top)
    assert len(examples) == min(10, summary["n"])


def test_wide_confusion_matrix(spark):
    from tagloom.operators.evaluation import confusion_counts, confusion_matrix_wide

    rows = [(1, "a", "a"), (2, "a", "b"), (3, "b", "b"), (4, "c", "a"), (5, "a", "a")]
    df = spark.createDataFrame(rows, "post_id long, label string, pred_label string")
    got = [tuple(r) for r in confusion_matrix_wide(confusion_counts(df), ["a", "b", "c"]).collect()]
    assert got == [("a", 2, 1, 0), ("b", 0, 1, 0), ("c", 1, 0, 0)]
