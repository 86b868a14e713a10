"""Seeded sampling, resampling and sink jobs against their DuckDB statements, row for row."""

from __future__ import annotations

import pytest

from tagloom.plans import posts as P
from tagloom.plans import sampling_sql as S

from .conftest import assert_same_rows, tables_dir

CASES = [
    (P.stratified_limit, S.STRATIFIED_LIMIT_SQL),
    (P.oversample_minority, S.OVERSAMPLE_MINORITY_SQL),
    (P.bootstrap_sample, S.BOOTSTRAP_SAMPLE_SQL),
    (P.balanced_resample, S.BALANCED_RESAMPLE_SQL),
    (P.calibration_set, S.CALIBRATION_SET_SQL),
    (P.text_lines_round_trip, S.WRITE_TEXT_LINES_SQL),
    (P.json_records_round_trip, S.WRITE_JSON_RECORDS_SQL),
    (P.record_ids, S.ASSIGN_RECORD_IDS_SQL),
    (P.augmented_posts, S.AUGMENT_TEXT_SQL),
    (P.augment_minority, S.AUGMENT_MINORITY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, tables_dir(scale)), sql, scale)
