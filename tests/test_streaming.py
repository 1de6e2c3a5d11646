"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shardfit import Settings
from shardfit.limits import BROADCAST_VALUES
from shardfit.plans import streams
from shardfit.plans.sql import build_query
from shardfit.storage import VersionedTable
from shardfit.streaming.changes import ChangeLog
from shardfit.streaming.learning import OnlineTraining
from tests.support import stored
from tests.support.brute_force import ReferenceDataset
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.frames import to_examples
from tests.support.quality import check_online_weights


def run_with_restart(spark, job, source_dir, table_name, work_dir: Path):
    """Stream a table in micro-batches over two runs, simulating a crash before the first run commits its last batch."""
    source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    input_dir = work_dir / f"{table_name}.parquet"
    output_dir = work_dir / "output"
    input_dir.mkdir()
    pq.write_table(
        pq.read_table(f"{source_dir}/stored_models.parquet"),
        work_dir / "stored_models.parquet",
    )
    batch_size = len(source_table) // 3

    pq.write_table(source_table[:batch_size], input_dir / "a.parquet")
    job(spark, str(work_dir), str(output_dir), files_per_batch=1)
    (commits_dir,) = output_dir.rglob("commits")
    for commit_file in commits_dir.iterdir():
        commit_file.unlink()

    for name, batch in {
        "b": source_table[batch_size : 2 * batch_size],
        "c": source_table[:0],
        "d": source_table[2 * batch_size :],
    }.items():
        pq.write_table(batch, input_dir / f"{name}.parquet")
    return job(spark, str(work_dir), str(output_dir), files_per_batch=1)


def test_ingests_each_line_exactly_once(spark, odd_dir, tmp_path):
    totals_df = run_with_restart(
        spark,
        streams.stream_libsvm_ingest,
        odd_dir,
        "libsvm_regression_lines",
        tmp_path,
    )
    assert_same_rows(
        totals_df, collect_rows(run_sql(build_query("stream_libsvm_ingest"), odd_dir))
    )
    examples, quarantine = (
        VersionedTable(spark, f"{tmp_path}/output/{name}")
        for name in ("examples", "quarantine")
    )
    line_ids = [example[:1] for example in stored.lines(odd_dir, binary=False).examples]
    assert_same_rows(examples.read_all().select("line_id"), line_ids)
    assert quarantine.read_all().count() == sum(
        row.malformed for row in totals_df.collect()
    )


def test_trains_on_each_batch_exactly_once(spark, sample_dir, tmp_path):
    weights_df = run_with_restart(
        spark, streams.stream_online_fit, sample_dir, "dense_points", tmp_path
    )
    check_online_weights(collect_rows(weights_df), sample_dir)
    assert len(VersionedTable(spark, f"{tmp_path}/output/model").versions()) == 3


def test_online_sparse_model_can_exceed_broadcast_limit(spark, configure, tmp_path):
    batches = [
        ReferenceDataset(
            [(k, 0, float(k % 2), {k % num_features: 1.0}) for k in range(24)]
        )
        for num_features in (3, 12)
    ]

    def train_online(model_dir):
        trainer = OnlineTraining(
            spark,
            str(model_dir),
            Settings(iterations=1),
            partial(to_examples, spark, sparse=True),
        )
        for batch_id, batch in enumerate(batches):
            trainer.learn(batch, batch_id)
        return trainer.model().weight_table()

    expected = collect_rows(train_online(tmp_path / "broadcast"))
    configure({BROADCAST_VALUES.key: 5})
    assert_same_rows(train_online(tmp_path / "joined"), expected)


def test_change_log_reads_are_consistent_across_snapshots(spark, tmp_path):
    change_log = ChangeLog(
        spark, str(tmp_path), lambda df: df.groupBy("id").agg(F.sum("n").alias("n")), 2
    )
    for batch_id in (0, 1, 1, 2):
        change_log.add(spark.range(batch_id + 1).selectExpr("id", "1L AS n"), batch_id)
        assert_same_rows(
            change_log.read(),
            [(key, batch_id + 1 - key) for key in range(batch_id + 1)],
        )
    assert change_log.snapshots.versions() == [1]
