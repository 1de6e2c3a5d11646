"""LIBSVM text format: ``label index:value index:value ...``, one example per line, with ascending 1-based indices.

Spark's built-in ``libsvm`` source fails on the first malformed line and does not track each row's source file. This
parser assigns every line a parse status instead, and preserves its file and line order because files serve as shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    expr,
    inline_outer,
    lit,
    regexp_extract,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from shardfit.functions.vectors import (
    MAX_FEATURES,
    FeatureSpace,
    all_finite,
    is_strictly_increasing_within,
    is_finite,
    sparse_vector,
)
from shardfit.sources.examples import Examples

EXAMPLE = "example"
SKIPPED = "skipped"
MALFORMED_REASONS = ("bad_label", "bad_pair", "bad_index")

LIBSVM_SPACE = FeatureSpace(MAX_FEATURES, sparse=True)

# With at least this many tasks per core, partition skew no longer matters.
_BALANCED_TASK_WAVES = 8

_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
# Possessive quantifiers prevent a regex stack overflow on arbitrarily long lines.
_VALID_LINE_PATTERN = rf"\A{_NUMBER_PATTERN}(?: ++[0-9]++:{_NUMBER_PATTERN})*+\z"
_LEADING_NUMBER_PATTERN = rf"\A({_NUMBER_PATTERN})(?: |\z)"


def rebalance_lines(lines: DataFrame) -> DataFrame:
    """Repartition the lines evenly if there are so few partitions that a skewed one would cause a straggler task.

    Parsing a line costs over ten times as much as shuffling it. Large inputs have enough tasks to balance the load
    and are not shuffled.
    """
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    num_tasks = lines.rdd.getNumPartitions()
    return (
        lines.repartition(max(num_cores, num_tasks), "file_id", "line_id")
        if num_tasks < _BALANCED_TASK_WAVES * num_cores
        else lines
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse batch or streaming ``line_text``, adding ``verdict``, ``raw_label``, ``indices`` (0-based) and ``vals``.

    ``verdict`` is the parse status: ``example``, ``skipped`` (null, blank or a ``#`` comment), or the first matching
    error: ``bad_label`` (the first token is not a finite number), ``bad_pair`` (a later token is not ``digits:number``)
    or ``bad_index`` (indices are outside the positive integer range or not strictly increasing). The other three
    columns are null unless the line is a valid example. Malformed input never fails the job.
    """
    text, numbers = col("text"), col("numbers")
    tokens = expr(
        "try_cast(array_remove(split(replace(text, ':', ' '), ' '), '') AS array<double>)"
    )
    fields = struct(
        coalesce(
            numbers[0],
            regexp_extract(text, _LEADING_NUMBER_PATTERN, 1).try_cast("double"),
        ).alias("raw_label"),
        expr("try_cast(filter(numbers, (n, k) -> k % 2 = 1) AS array<int>) AS indices"),
        expr("filter(numbers, (n, k) -> k % 2 = 0 AND k > 0) AS vals"),
    )
    parse_status = (
        when(expr("text IS NULL OR text = '' OR startswith(text, '#')"), SKIPPED)
        .when(~is_finite(col("raw_label")), "bad_label")
        .when(~all_finite(col("vals")), "bad_pair")
        .when(
            ~is_strictly_increasing_within(col("indices"), 1, MAX_FEATURES), "bad_index"
        )
        .otherwise(EXAMPLE)
    )
    # Spark does not push a predicate below the generator that produces its input. These single-row generators
    # block predicate pushdown, so filters on ``verdict`` do not repeat the parsing and validation.
    parsed_df = (
        lines.withColumn("text", btrim("line_text", lit(" \t\r\n")))
        .withColumn("numbers", when(text.rlike(_VALID_LINE_PATTERN), tokens))
        .select(*lines.columns, "text", inline_outer(array(fields)))
        .select(
            *lines.columns,
            explode_outer(array(parse_status)).alias("verdict"),
            "raw_label",
            "indices",
            "vals",
        )
    )
    is_valid = col("verdict") == EXAMPLE
    return parsed_df.withColumns(
        {
            "raw_label": when(is_valid, col("raw_label")),
            "indices": when(is_valid, transform("indices", lambda index: index - 1)),
            "vals": when(is_valid, col("vals")),
        }
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid parsed lines, with a binary ``label``: 1 if ``raw_label`` is positive, otherwise 0."""
    return parsed_df.where(col("verdict") == EXAMPLE).select(
        "line_id",
        "file_id",
        "raw_label",
        _class_label().alias("label"),
        "indices",
        "vals",
    )


def filter_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their original columns and a rejection ``reason``."""
    malformed_df = parsed_df.where(col("verdict").isin(*MALFORMED_REASONS))
    return malformed_df.drop("raw_label", "indices", "vals").withColumnRenamed(
        "verdict", "reason"
    )


def dimension() -> Column:
    """Return an aggregate for the largest 1-based feature index in the valid parsed lines, or 0 if there is none."""
    return coalesce(F.max(try_element_at("indices", lit(-1))) + 1, lit(0))


def libsvm_examples(lines: DataFrame, *, binary: bool) -> Examples:
    """Parse lines into sparse examples sharded by source file. Malformed lines are marked unusable."""
    examples_df = (
        parse_lines(rebalance_lines(lines))
        .where(col("verdict") != SKIPPED)
        .select(
            col("line_id").alias("row_id"),
            col("file_id").alias("shard_id"),
            (_class_label() if binary else col("raw_label")).alias("label"),
            sparse_vector(col("indices"), col("vals")).alias("features"),
            (col("verdict") == EXAMPLE).alias("usable"),
        )
    )
    return Examples(examples_df, LIBSVM_SPACE, costly=True)


def to_libsvm_lines(examples: Examples) -> DataFrame:
    """Serialize the usable sparse examples as ``(line_id, file_id, line_text)``. Doubles round-trip exactly."""
    vector = col("features")
    pairs = zip_with(
        vector["indices"],
        vector["vals"],
        lambda index, value: concat_ws(":", index + 1, value),
    )
    text = concat_ws(" ", col("label").cast("string"), pairs).alias("line_text")
    return examples.usable().select(
        examples.row_id().alias("line_id"), col("shard_id").alias("file_id"), text
    )


def _class_label() -> Column:
    return (col("raw_label") > 0).cast("double")
