"""Tests for versioned tables and for workflow recovery and idempotency."""

from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from shardfit import L2, Settings, train_resumably
from shardfit.plans import lifecycle, preparation
from shardfit.storage import VersionedTable, get_checkpoint_dir
from tests.support import stored
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.frames import (
    assert_matches_reference_fit,
    generate_random_data,
    to_examples,
)


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "a table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(9, spark.range(2))
    table.commit(9, spark.range(50))
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(4).select(
                when(col("id") < 3, col("id")).otherwise(raise_error("stop"))
            )
        )
    assert table.versions() == [9]

    table.publish(spark.range(1))
    assert collect_rows(table.read()) == [(0,)]
    assert sorted(collect_rows(table.read_all())) == [(0, 9), (0, 10), (1, 9)]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda directory: None,
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )


def test_resumed_fit_matches_uninterrupted_fit(spark, tmp_path):
    data = generate_random_data(sparse=False, shard_sizes={0: 30, 1: 12})
    initial_weights = [0.5] * 4
    examples = to_examples(spark, data, sparse=False)
    settings = Settings(
        rule=L2,
        optimizer="local_sgd",
        iterations=4,
        reg_param=0.1,
        local_steps=2,
        fraction=0.5,
    )
    assert (
        train_resumably(
            examples, settings, str(tmp_path), initial_weights, stop_after=2
        ).summary.iterations
        == 2
    )

    # Simulate a partially written checkpoint for the third iteration.
    incomplete_dir = tmp_path / "version=3" / "attempt=a0"
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-0.parquet").write_bytes(b"PAR1 cut off")
    mtimes_before_resume = get_file_mtimes(tmp_path)

    with pytest.raises(ValueError, match="step_size was 1.0, is 2.0"):
        train_resumably(
            examples, replace(settings, step_size=2.0), str(tmp_path), initial_weights
        )
    with pytest.raises(ValueError, match="examples was 42"):
        train_resumably(
            examples.requiring(col("row_id") > 0),
            settings,
            str(tmp_path),
            initial_weights,
        )
    assert_matches_reference_fit(
        train_resumably(examples, settings, str(tmp_path), initial_weights),
        data,
        settings,
        initial_weights,
    )
    assert mtimes_before_resume.items() <= get_file_mtimes(tmp_path).items()
    assert len(list(tmp_path.glob("*/*/_SUCCESS"))) == 4

    mtimes_after_resume = get_file_mtimes(tmp_path)
    assert_matches_reference_fit(
        train_resumably(examples, settings, str(tmp_path), initial_weights),
        data,
        settings,
        initial_weights,
    )
    assert get_file_mtimes(tmp_path) == mtimes_after_resume


def test_refresh_is_idempotent(spark, odd_dir, tmp_path):
    initial_rows = collect_rows(
        lifecycle.model_refresh_upsert(spark, odd_dir, str(tmp_path))
    )
    initial_mtimes = get_file_mtimes(tmp_path)
    assert sorted(
        collect_rows(lifecycle.model_refresh_upsert(spark, odd_dir, str(tmp_path)))
    ) == sorted(initial_rows)
    assert get_file_mtimes(tmp_path) == initial_mtimes


def test_refresh_upserts_into_existing_table(spark, odd_dir, tmp_path):
    refreshed_df = lifecycle.model_refresh_upsert(spark, odd_dir)
    target_only_df = refreshed_df.where("model_id = 0").withColumn(
        "model_id", lit(500).cast("long")
    )
    stale_df = refreshed_df.where("model_id = 4").withColumns(
        {"weight": lit(0.0), "revision": col("revision") - 1}
    )
    VersionedTable(spark, str(tmp_path)).publish(
        refreshed_df.where("model_id NOT IN (4, 5)")
        .union(stale_df)
        .union(target_only_df)
    )
    assert_same_rows(
        lifecycle.model_refresh_upsert(spark, odd_dir, str(tmp_path)),
        collect_rows(refreshed_df.union(target_only_df)),
    )


def test_rerun_keeps_one_model_per_date(spark, odd_dir, tmp_path):
    for _ in range(2):
        report_df = lifecycle.daily_warm_start(spark, odd_dir, str(tmp_path))
    date_counts_df = (
        VersionedTable(spark, str(tmp_path)).read().groupBy("observed_on").count()
    )
    assert_same_rows(
        date_counts_df, [(row.observed_on, 17) for row in report_df.collect()]
    )


def test_validation_routes_every_row_to_examples_or_quarantine(
    spark, odd_dir, tmp_path
):
    preparation.example_validation(spark, odd_dir, str(tmp_path))
    valid_df, invalid_df = (
        VersionedTable(spark, f"{tmp_path}/{name}").read()
        for name in ("examples", "quarantine")
    )
    assert_same_rows(
        valid_df.select("row_id"),
        [example[:1] for example in stored.points(odd_dir).examples],
    )
    assert valid_df.count() + invalid_df.count() == len(
        stored.table(odd_dir, "dense_points")
    )


def test_fit_requests_save_failure_reasons_and_weights(spark, odd_dir, tmp_path):
    lifecycle.fit_request_run(spark, odd_dir, str(tmp_path))
    outcomes = {
        row.fit_id: row
        for row in VersionedTable(spark, f"{tmp_path}/outcomes").read().collect()
    }
    assert all(
        (row.reason is None) == (row.status == "done") for row in outcomes.values()
    )
    assert (
        "'Logistic'" in outcomes[7].reason and "num_iterations" in outcomes[18].reason
    )
    weight_counts_df = (
        VersionedTable(spark, f"{tmp_path}/weights").read().groupBy("fit_id").count()
    )
    assert_same_rows(
        weight_counts_df,
        [(fit_id, 17) for fit_id, row in outcomes.items() if row.status == "done"],
    )
