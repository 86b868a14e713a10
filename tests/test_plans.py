"""Physical plans: SQL-only jobs stay in the JVM, and no job joins rows pairwise."""

from __future__ import annotations

import re

import pytest

from tagloom.plans import evaluation, posts, scoring, uploads

from .conftest import tables_dir

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "PythonMapInArrow")
PAIRWISE_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

SQL_ONLY = [
    posts.cleaned_posts,
    posts.deduplicated_texts,
    posts.label_text_pairs,
    posts.normalized_posts,
    posts.random_split,
    posts.stratified_split,
    posts.cap_per_class,
    posts.augment_minority,
    posts.oversample_minority,
    posts.balanced_resample,
    posts.bootstrap_sample,
    posts.record_ids,
    scoring.mine_hard_examples,
    scoring.export_parity,
    evaluation.predicted_labels,
    evaluation.linear_scores,
    evaluation.checkpoint_metrics,
    evaluation.export_confusion_matrix,
    evaluation.export_top_confusions,
    evaluation.export_agreement,
    evaluation.reviewed_labels,
    uploads.sniffed_records,
    uploads.corpus_rows,
    uploads.label_columns_by_name,
    uploads.header_layouts,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", SQL_ONLY, ids=lambda f: f.__name__)
def test_sql_only_jobs_have_no_python_and_no_pairwise_joins(spark, job):
    plan = _plan(job(spark, tables_dir("sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]
    assert not [n for n in PAIRWISE_NODES if n in plan]


RANKED = [
    posts.random_split,
    posts.stratified_split,
    posts.cap_per_class,
    posts.augment_minority,
    posts.oversample_minority,
    posts.balanced_resample,
]


@pytest.mark.parametrize("job", RANKED, ids=lambda f: f.__name__)
def test_rows_are_never_shuffled_by_label_alone(spark, job):

    lines = _plan(job(spark, tables_dir("sf0.001"))).splitlines()
    for i, line in enumerate(lines):
        if re.search(r"Exchange hashpartitioning\(label#\d+, \d+\)", line):
            # Only aggregated rows may move by label alone: the per-(label, bucket)
            # count table, or per-task partial counts of a class-size aggregate.
            below = lines[i + 1]
            assert "HashAggregate(keys=[label#" in below, below
            assert "_bucket#" in below or "partial_" in below, below
    assert any("_bucket#" in line for line in lines)
