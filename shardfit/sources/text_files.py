"""Read and write directories of text files as DataFrames of numbered lines."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    from_json,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_url_decode,
    when,
    xxhash64,
)

from shardfit.operators.lookups import broadcast_if_small, small_table
from shardfit.operators.numbering import number_sorted_rows
from shardfit.storage import VersionedTable, pin_input_splits, materialize_table

# A file ID is parsed from the file name, or from the partition directory that contains its part files.
_FILE_ID_PATTERNS = (
    r"(?:^|/)file_id=(-?[0-9]{1,19})$",
    r"(?:^|/)(-?[0-9]{1,19})(?:\.[^/]*)?$",
)
_PART_NAME_PATTERN = r"(?<=[0-9])/[^/]*$"
_PART_FILE_PATTERN = r"(?:^|/)file_id=-?[0-9]+/[^/]*$"
_URI_SCHEME_PATTERN = r"^[^/]*:/+"

# A file of up to this many characters is written by one task, as a single part file.
_MAX_PART_CHARACTERS = 1 << 28


class TextFolder:
    """Recursive reader for a directory of text files. Reads the latest version of :func:`write_lines` output.

    Each file has a unique ``file_id``. It is ``N`` for a file named ``N`` or ``N.ext``, and for the part files in a
    ``file_id=N`` partition directory, which form one logical file. If the ID is missing or collides with another
    file's, a hash of the relative path is used instead.

    Part files are ordered by name using natural sort: ``part-99999`` precedes ``part-100000``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        folder = VersionedTable(spark, folder).newest_folder() or folder
        self._text = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(
            folder
        )
        self._paths = self._text.inputFiles()
        root = spark._jvm.org.apache.hadoop.fs.Path(folder)
        root = (
            root.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(root)
            .toUri()
            .toString()
        )
        self._root = re.sub(_URI_SCHEME_PATTERN, "", root).rstrip("/") + "/"

    def files(self) -> DataFrame:
        """Return ``(file_id, name)`` for every file, including empty files."""
        paths = small_table(
            self.spark, [(path,) for path in self._paths], "path string"
        )
        return paths.select(
            self._file_id().alias("file_id"), self._name().alias("name")
        ).distinct()

    def lines(self) -> DataFrame:
        """Return ``(line_id, file_id, line_text, path)``, where ``line_id`` is the 1-based line number in the file.

        Large files are read by multiple tasks. An initial scan counts the lines per input split; the text is not copied.
        """
        lines_df = pin_input_splits(
            self._text.select(
                col("value").alias("line_text"),
                col("_metadata.file_path").alias("path"),
                col("_metadata.file_block_start").alias("split"),
                monotonically_increasing_id().alias("_position"),
            )
        )
        max_splits = len(self._paths) + 2 * lines_df.rdd.getNumPartitions()
        sort_keys = [_natural_sort_key(substring_index("path", "/", -1))]
        numbered_df = number_sorted_rows(
            lines_df,
            {"file_id": self._file_id()},
            ["path", "split"],
            max_splits,
            sort_keys,
        )
        return numbered_df.select(
            (col("place") + 1).alias("line_id"), "file_id", "line_text", "path"
        )

    def _name(self) -> Column:
        """Return the relative path of a file, or of its partition directory if it is a part file."""
        rel_path = regexp_replace(
            "path", rf"{_URI_SCHEME_PATTERN}(?:\Q{self._root}\E)?", ""
        )
        return when(
            rel_path.rlike(_PART_FILE_PATTERN),
            regexp_replace(rel_path, _PART_NAME_PATTERN, ""),
        ).otherwise(rel_path)

    def _file_id(self) -> Column:
        parsed_id = coalesce(
            *(
                regexp_extract(self._name(), pattern, 1).try_cast("long")
                for pattern in _FILE_ID_PATTERNS
            )
        )
        duplicate_ids = from_json(lit(str(self._contested())), "array<long>")
        return coalesce(
            when(~array_contains(duplicate_ids, parsed_id), parsed_id),
            xxhash64(self._name()),
        )

    def _contested(self) -> list[int]:
        names_by_id: dict[int, set[str]] = defaultdict(set)
        for path in self._paths:
            name = (
                re.sub(_PART_NAME_PATTERN, "", path)
                if re.search(_PART_FILE_PATTERN, path)
                else path
            )
            if id_match := next(
                filter(
                    None, (re.search(pattern, name) for pattern in _FILE_ID_PATTERNS)
                ),
                None,
            ):
                names_by_id[int(id_match[1])].add(name)
        return [
            file_id
            for file_id, names in names_by_id.items()
            if len(names) > 1 and -(2**63) <= file_id < 2**63
        ]


def _natural_sort_key(name: Column) -> Column:
    """URL-decode a file name and zero-pad its numbers to 20 digits so that they sort numerically."""
    decoded_name = coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
    return regexp_replace(
        regexp_replace(decoded_name, "[0-9]+", "0" * 19 + "$0"), "0*([0-9]{20,})", "$1"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of text files as ``(line_id, file_id, line_text, path)``; see :class:`TextFolder`."""
    return TextFolder(spark, folder).lines()


def write_lines(
    lines: DataFrame, folder: str, part_characters: int = _MAX_PART_CHARACTERS
) -> None:
    """Write ``(line_id, file_id, line_text)`` as one text file per ``file_id``, in ``line_id`` order.

    Only files larger than ``part_characters`` are written by multiple tasks, as ordered part files. Each call publishes
    a complete new version of the directory, so reruns do not duplicate lines.
    """
    size_flags = lines.groupBy("file_id").agg(
        (F.sum(length("line_text")) > part_characters).alias("is_large")
    )
    flagged_df = lines.join(
        broadcast_if_small(materialize_table(size_flags.where("is_large")), 2),
        "file_id",
        "left",
    )
    partitioned_df = flagged_df.repartitionByRange(
        "file_id", when(col("is_large"), col("line_id"))
    )
    sorted_df = partitioned_df.sortWithinPartitions("file_id", "line_id").select(
        "file_id", "line_text"
    )
    VersionedTable(lines.sparkSession, folder).publish_files(
        sorted_df.write.partitionBy("file_id").format("text")
    )
