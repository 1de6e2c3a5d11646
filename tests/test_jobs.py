"""Test each built-in job against an independently computed expected result."""

from __future__ import annotations

from operator import attrgetter

import pytest

from shardfit.plans import (
    classification,
    gradients,
    libsvm,
    preparation,
    scoring,
    streams,
)
from shardfit.plans.sql import build_query
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import EXPECTED
from tests.support.frames import get_physical_plan
from tests.support.quality import QUALITY_CHECKS

JOBS_WITH_REFERENCE_SQL = [
    classification.minibatch_fit,
    classification.local_sgd_fit,
    classification.tiny_batch_fit,
    libsvm.libsvm_scan,
    libsvm.libsvm_export,
    preparation.example_validation,
    preparation.labeled_examples,
    preparation.intercept_column,
    preparation.shard_profile,
    preparation.tiny_batch_assign,
    gradients.logistic_gradient,
    gradients.hinge_gradient,
    gradients.squared_gradient,
    gradients.sparse_gradient,
    gradients.shard_gradient,
    gradients.tiny_batch_gradient,
    gradients.batch_model_average,
    gradients.shard_model_average,
    scoring.logistic_predict,
    scoring.svm_predict,
    scoring.regression_predict,
    scoring.sparse_predict,
    scoring.holdout_classification_report,
    scoring.holdout_regression_report,
    scoring.holdout_auc,
    scoring.decision_threshold_tuning,
    streams.stream_libsvm_ingest,
    streams.stream_scoring,
    streams.stream_loss_monitor,
]

job_name = attrgetter("__name__")


@pytest.mark.parametrize("job", EXPECTED, ids=job_name)
def test_job_matches_reference_implementation(spark, odd_dir, job):
    assert_same_rows(job(spark, odd_dir), EXPECTED[job](odd_dir))


@pytest.mark.parametrize("job", QUALITY_CHECKS, ids=job_name)
def test_job_passes_quality_checks(spark, odd_dir, job):
    QUALITY_CHECKS[job](collect_rows(job(spark, odd_dir)), odd_dir)


def test_sparse_predict_does_not_shuffle(spark, odd_dir):
    assert "Exchange" not in get_physical_plan(scoring.sparse_predict(spark, odd_dir))


def test_predict_reports_unscored_counts_and_writes_only_with_output_path(
    spark, odd_dir, tmp_path, caplog
):
    predictions_df = scoring.svm_predict(spark, odd_dir)
    scored_count = len(predictions_df.collect())
    unscored_counts = (
        predictions_df._jdf.queryExecution()
        .observedMetrics()
        .apply("unscored_svm_requests")
    )
    assert (
        scored_count + unscored_counts.get(0) + unscored_counts.get(1)
        == spark.read.parquet(f"{odd_dir}/scoring_requests.parquet").count()
    )
    assert "scoring_requests" in "".join(predictions_df.inputFiles())
    assert (
        scoring.svm_predict(spark, odd_dir, f"{tmp_path}/answers").count()
        == scored_count
    )
    assert f"'no_model': {unscored_counts.get(0)}" in caplog.text
