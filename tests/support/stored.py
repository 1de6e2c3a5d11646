"""Read and filter the Parquet tables in a data directory row by row, without Spark."""

from __future__ import annotations

import math
from collections import defaultdict
from functools import cache

import pyarrow.parquet as pq

from tests.support.brute_force import ReferenceDataset, parse_libsvm_line


def finite(value) -> bool:
    return value is not None and math.isfinite(value)


def is_valid_vector(vector, length: int) -> bool:
    return vector is not None and len(vector) == length and all(map(finite, vector))


def add_intercept(vector) -> dict[int, float]:
    return dict(enumerate([1.0, *vector]))


@cache
def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_valid_rows(folder: str, name: str) -> list[dict]:
    return [row for row in table(folder, name) if is_valid_vector(row["features"], 16)]


@cache
def points(
    folder: str,
    target: str = "label",
    name: str = "dense_points",
    *,
    both: bool = False,
) -> ReferenceDataset:
    """Load dense points with a valid ``target``. If ``both`` is set, require a valid label and a valid response."""
    validators = {
        "label": lambda row: row["label"] in (0, 1),
        "response": lambda row: finite(row["response"]),
    }
    required_checks = list(validators.values()) if both else [validators[target]]
    rows = [
        row
        for row in read_valid_rows(folder, name)
        if all(check(row) for check in required_checks)
    ]
    return ReferenceDataset(
        [
            (
                row["row_id"],
                row["shard_id"],
                row[target],
                add_intercept(row["features"]),
            )
            for row in rows
        ]
    )


@cache
def sparse_points(folder: str) -> ReferenceDataset:
    examples = []
    for row in table(folder, "sparse_points"):
        indices = row["indices"]
        if (
            row["label"] not in (0, 1)
            or indices is None
            or None in indices
            or not is_valid_vector(row["vals"], len(indices))
        ):
            continue
        if indices == sorted(set(indices)) and all(
            0 <= index < 2**20 for index in indices
        ):
            vector = dict(zip(indices, row["vals"], strict=True))
            examples.append((row["row_id"], row["shard_id"], row["label"], vector))
    return ReferenceDataset(examples)


@cache
def lines(folder: str, *, binary: bool) -> ReferenceDataset:
    examples = []
    for row in table(folder, "libsvm_lines" if binary else "libsvm_regression_lines"):
        status, label, vector = parse_libsvm_line(row["line_text"])
        if status == "example":
            examples.append(
                (
                    row["line_id"],
                    row["file_id"],
                    float(label > 0) if binary else label,
                    vector,
                )
            )
    return ReferenceDataset(examples)


def models(folder: str, *kinds: str) -> list[dict]:
    return [
        row
        for row in table(folder, "stored_models")
        if row["model_kind"] in kinds and is_valid_vector(row["weights"], 17)
    ]


def load_complete_readings(folder: str) -> list[list[float]]:
    """Return the six measurements of each reading, with power last. Skip readings with null or non-finite values."""
    rows = [list(row.values())[1:] for row in table(folder, "machine_readings")]
    return [[float(value) for value in row] for row in rows if is_valid_vector(row, 6)]


def build_line_report(folder: str) -> list[tuple]:
    """Return each file's line count, counts by parse status, and maximum 1-based feature index among valid examples."""
    lines_by_file = defaultdict(list)
    for row in table(folder, "libsvm_lines"):
        lines_by_file[row["file_id"]].append(parse_libsvm_line(row["line_text"]))
    report = []
    for file_id, parsed_lines in lines_by_file.items():
        statuses = [status for status, _, _ in parsed_lines]
        counts = [
            statuses.count(name)
            for name in ("example", "skipped", "bad_label", "bad_pair", "bad_index")
        ]
        report.append(
            (
                file_id,
                len(parsed_lines),
                *counts,
                max((max(x) + 1 for _, _, x in parsed_lines if x), default=0),
            )
        )
    return report
