"""Tests for staging tables, skew joins to aggregates, and array sums across tasks."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor

from shardfit.llm.rolling import RollingHash
from shardfit.llm.staging import skew_join, self_cleaning, broadcast_object, staged
from shardfit.llm.sums import sum_over_tasks
from tests.support.frames import get_physical_plan


def exists(file_uris):
    return [Path(urlparse(uri).path).exists() for uri in file_uris]


def test_self_cleaning_removes_only_its_own_staging_tables(spark):
    input_df = staged(spark.range(0, 3, 1, 1))
    intermediate_files = []

    @self_cleaning
    def double_ids(df):
        intermediate_df = staged(df.selectExpr("2 * id AS id"))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert sorted(row.id for row in double_ids(input_df).collect()) == [0, 2, 4]
    assert (exists(input_df.inputFiles()), exists(intermediate_files)) == (
        [True],
        [False],
    )


def test_using_broadcast_object_does_not_modify_its_class(spark):
    hasher = RollingHash()
    original_method = RollingHash.of_windows
    assert (
        broadcast_object(spark, hasher)() is hasher
        and RollingHash.of_windows is original_method
    )


def test_skew_join_to_aggregate_splits_hot_key(spark, configure):
    aqe_settings = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 40}
    )
    configure(
        {f"spark.sql.adaptive.{key}": value for key, value in aqe_settings.items()}
    )
    skewed_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key").agg(
        F.max("count"), bit_xor("value")
    )
    assert joined_df.collect()[0][0] == 10_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("tasks", [4, 10**4])
def test_sums_arrays_across_tasks(spark, tasks):
    array = np.maximum(np.arange(-20_000, 20_000), 0).reshape(200, 200)
    assert np.array_equal(
        sum_over_tasks(spark.range(0, 4, 1, 4), lambda rows: array, array.shape, tasks),
        4 * array,
    )
