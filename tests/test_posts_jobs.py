"""Posts jobs against their DuckDB statements, over the full sf0.01 and the odd tables."""

from __future__ import annotations

import pytest

from tagloom.plans import posts as P
from tagloom.plans import posts_sql as S

from .conftest import assert_same_rows, tables_dir

CASES = [
    (P.cleaned_posts, S.CLEANED_POSTS_SQL),
    (P.blank_free_posts, S.BLANK_FREE_POSTS_SQL),
    (P.min_length_posts, S.MIN_LENGTH_POSTS_SQL),
    (P.truncated_posts, S.TRUNCATED_POSTS_SQL),
    (P.labelled_posts, S.LABELLED_POSTS_SQL),
    (P.json_corpus_rows, S.JSON_CORPUS_ROWS_SQL),
    (P.normalized_posts, S.NORMALIZED_POSTS_SQL),
    (P.deduplicated_texts, S.DEDUPLICATED_TEXTS_SQL),
    (P.label_text_pairs, S.LABEL_TEXT_PAIRS_SQL),
    (P.label_dictionary, S.LABEL_DICTIONARY_SQL),
    (P.balanced_weights, S.BALANCED_WEIGHTS_SQL),
    (P.focal_weights, S.FOCAL_WEIGHTS_SQL),
    (P.smoothed_weights, S.SMOOTHED_WEIGHTS_SQL),
    (P.prior_bias, S.PRIOR_BIAS_SQL),
    (P.random_split, S.RANDOM_SPLIT_SQL),
    (P.stratified_split, S.STRATIFIED_SPLIT_SQL),
    (P.cap_per_class, S.CAP_PER_CLASS_SQL),
    (P.sample_n, S.SAMPLE_N_SQL),
    (P.head_per_split, S.HEAD_PER_SPLIT_SQL),
    (P.head_label_counts, S.HEAD_LABEL_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, tables_dir(scale)), sql, scale)
