"""Ingest raw input into training and quarantine tables, accounting for every row, and export examples to LIBSVM.

Each table is a :class:`~shardfit.storage.VersionedTable` under the output directory. Every run publishes a complete new
version, so reruns do not create duplicate rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from shardfit.sources import libsvm
from shardfit.sources.examples import Examples, rejection_reason
from shardfit.sources.text_files import TextFolder, write_lines
from shardfit.storage import VersionedTable

log = logging.getLogger(__name__)


def ingest_libsvm(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load a directory of LIBSVM files into the ``examples`` and ``quarantine`` tables, parsing each line once.

    Returns the ``report`` table, with each file's ``line_count``, line counts by parse status, and ``dimension``.
    An empty file gets a row of zeros. The ``files`` table maps each ``file_id`` to its file name.
    """
    source = TextFolder(spark, input_dir)
    files_df = VersionedTable(spark, f"{output_dir}/files").publish(source.files())
    parsed_df = libsvm.parse_lines(libsvm.rebalance_lines(source.lines()))
    status = col("verdict")
    parsed_df = parsed_df.withColumn(
        "line_text", when(status.isin(*libsvm.MALFORMED_REASONS), col("line_text"))
    ).persist()
    try:
        VersionedTable(spark, f"{output_dir}/examples").publish(
            libsvm.filter_valid_lines(parsed_df)
        )
        VersionedTable(spark, f"{output_dir}/quarantine").publish(
            libsvm.filter_malformed_lines(parsed_df)
        )
        file_stats_df = parsed_df.groupBy("file_id").agg(
            count("*").alias("line_count"),
            count_if(status == libsvm.EXAMPLE).alias("examples"),
            *(
                count_if(status == name).alias(name)
                for name in (libsvm.SKIPPED, *libsvm.MALFORMED_REASONS)
            ),
            libsvm.dimension().alias("dimension"),
        )
        report_df = (
            files_df.select("file_id").join(file_stats_df, "file_id", "left").fillna(0)
        )
        return VersionedTable(spark, f"{output_dir}/report").publish(report_df)
    finally:
        parsed_df.unpersist()


def export_libsvm(examples: Examples, output_dir: str) -> int:
    """Write sparse examples as LIBSVM files, one per shard, and return the number of skipped rows."""
    if not examples.space.sparse:
        raise ValueError("only sparse examples can be exported")
    examples = examples.requiring(
        col("shard_id").isNotNull() & examples.row_id().isNotNull()
    )
    write_lines(libsvm.to_libsvm_lines(examples), output_dir)
    num_skipped = examples.rows.where("NOT usable").count()
    log.log(
        logging.WARNING if num_skipped else logging.INFO,
        "exported to %s, %d rows left out",
        output_dir,
        num_skipped,
    )
    return num_skipped


def validate_points(points_df: DataFrame, dimension: int, output_dir: str) -> DataFrame:
    """Split dense binary classification rows into the ``examples`` and ``quarantine`` tables; return the latter."""
    spark = points_df.sparkSession
    validated_df = points_df.withColumn(
        "reason", rejection_reason(col("label"), col("features"), dimension)
    )
    VersionedTable(spark, f"{output_dir}/examples").publish(
        validated_df.where("reason IS NULL").drop("reason")
    )
    return VersionedTable(spark, f"{output_dir}/quarantine").publish(
        validated_df.where("reason IS NOT NULL")
    )
