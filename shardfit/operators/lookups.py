"""Join and pagination helpers for lookup tables that may be too large to broadcast or collect."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardfit.limits import BROADCAST_VALUES, PAGE_ROWS
from shardfit.storage import new_checkpoint_path


def broadcast_if_small(
    df: DataFrame, values_per_row: int, rows: int | None = None
) -> DataFrame:
    """Hint a broadcast join if ``df`` is within the broadcast threshold, and a sort-merge join otherwise.

    In the sort-merge join, adaptive query execution splits skewed keys on the other side.

    :param values_per_row: the maximum number of numeric values in a row.
    :param rows: a known upper bound on the row count. If omitted, the rows are counted.
    """
    rows = df.count() if rows is None else rows
    return df.hint(
        "broadcast"
        if rows * values_per_row <= BROADCAST_VALUES.of(df.sparkSession)
        else "merge"
    )


def map_pages(
    df: DataFrame, process_page: Callable[[list[Row]], DataFrame]
) -> DataFrame:
    """Apply ``process_page`` to a DataFrame of models or requests in bounded pages, and union the results.

    Rows in the same page share scans of the examples. Pages are ordered by the first column, which must not be null;
    an empty DataFrame produces one empty page. With multiple pages, each result is written to the shared checkpoint
    directory before the next page is fetched.
    """
    spark = df.sparkSession
    page_size = PAGE_ROWS.of(spark)
    head = df.take(page_size + 1)
    if len(head) <= page_size:
        return process_page(sorted(head, key=lambda row: row[0]))
    output_path = new_checkpoint_path(spark, "pages")
    sort_key = df.columns[0]
    sorted_df = df.repartitionByRange(
        df.count() // page_size + 1, sort_key
    ).sortWithinPartitions(sort_key)
    for page in batched(sorted_df.toLocalIterator(), page_size):
        process_page(list(page)).write.mode("append").parquet(output_path)
    return spark.read.parquet(output_path)


def small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows, using Arrow to avoid running a job on Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
