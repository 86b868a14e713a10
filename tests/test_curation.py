"""The curation pipeline: stage counts add up, caps and fills hold, the final dedup behaves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagloom.plans import curation

from .conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stage_counts_and_balance(spark, scale):
    d = tables_dir(scale)
    target, cap = 40, 15
    rows, stats = curation.curate(spark, d, target=target, augment_max_per_class=cap)
    rows = rows.persist()
    s = stats.first()
    pool = curation.candidate_rows(spark, d)
    known = {r["label"] for r in spark.read.parquet(f"{d}/models.parquet").filter("model_id = 9301")
             .select(F.explode("labels").alias("label")).collect()}
    sizes = {r["label"]: r["count"] for r in pool.filter(F.col("label").isin(*known)).groupBy("label").count().collect()}
    assert s["total_in"] == pool.count()
    assert s["dropped_unknown_label"] == s["total_in"] - sum(sizes.values())
    assert s["after_total"] == rows.count() == sum(s["class_dist"].values())
    assert rows.select("label", "content").distinct().count() == rows.count()
    assert rows.select("id").distinct().count() == rows.count()
    full, full_stats = curation.curate(spark, d, target=target, augment_max_per_class=cap, final_dedup=False)
    assert rows.count() == full.select("label", "content").distinct().count()
    assert full_stats.first()["class_dist"] == {lab: target for lab in sizes}
    for lab, n in sizes.items():
        assert s["class_dist"][lab] <= target
        if n < target:
            assert s["augment_count"][lab] == min(cap, target - n)
        else:
            assert lab not in s["augment_count"]
    assert rows.filter(F.length("content") > 256).count() == 0


def test_without_final_dedup_every_class_is_full(spark):
    d = tables_dir("sf0.001")
    rows, stats = curation.curate(spark, d, target=40, augment_max_per_class=15, final_dedup=False)
    dist = stats.first()["class_dist"]
    assert set(dist.values()) == {40}
    assert rows.count() == 40 * len(dist)


def test_auto_mode_labels_confident_scored_rows(spark):
    d = tables_dir("sf0.001")
    rows, stats = curation.curate(spark, d, target=40, augment_max_per_class=15, auto_label=True, conf_threshold=0.5)
    s = stats.first()
    assert s["auto_label"] is True and s["auto_conf_thres"] == 0.5
    assert s["auto_labeled"] + s["auto_dropped_low_conf"] + s["auto_unscored"] == s["total_in"]
    names = set(spark.read.parquet(f"{d}/models.parquet").filter("model_id = 9301").first()["labels"])
    assert set(s["class_dist"]) <= names
    assert s["after_total"] == rows.count() == sum(s["class_dist"].values())
    assert "dropped_unknown_label" not in stats.columns
