"""Small test tables covering invalid data and skew. All rows, including the malformed lines, are synthetic."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf

# Synthetic edge cases for the LIBSVM parser, each paired with its expected parse status.
EDGE_CASE_LINES = [
    ("+1", "example"),
    ("  -1   2:1.5  7:.5 \r", "example"),
    ("\t0 007:2. 9:-1E-3 11:0\t", "example"),
    ("1.0 3:+1.5e-01 2147483647:0.25", "example"),
    ("-.5 00000000000000000000004:1e-400", "example"),
    (None, "skipped"),
    ("", "skipped"),
    (" \r", "skipped"),
    ("  # größe 1 2:3", "skipped"),
    ("? 1:1", "bad_label"),
    ("nan 1:1", "bad_label"),
    ("1e999 0:x", "bad_label"),
    ("1d 1:1", "bad_label"),
    ("0x10 1:1", "bad_label"),
    (". 1:1", "bad_label"),
    ("3:1 4:1", "bad_label"),
    ("1\t2:1", "bad_label"),
    ("\N{MINUS SIGN}1 2:1", "bad_label"),
    ("1\N{LINE SEPARATOR}", "bad_label"),
    ("1 2:", "bad_pair"),
    ("1 :2", "bad_pair"),
    ("1 2", "bad_pair"),
    ("1 2:3:4", "bad_pair"),
    ("1 qid:7 2:1", "bad_pair"),
    ("1 -3:1", "bad_pair"),
    ("1 +3:1", "bad_pair"),
    ("1 2:0,25", "bad_pair"),
    ("1 2:Infinity", "bad_pair"),
    ("1 0:1 2:-1e999", "bad_pair"),
    ("1 2:1e", "bad_pair"),
    ("1 2:1f", "bad_pair"),
    ("1 2:1 # note", "bad_pair"),
    ("1 2:1\t3:1", "bad_pair"),
    ("1 2:1\r 3:1", "bad_pair"),
    ("1 2:\N{FULLWIDTH DIGIT ONE}", "bad_pair"),
    ("1 2:1\N{NO-BREAK SPACE}", "bad_pair"),
    ("1 2:1\N{NEXT LINE}", "bad_pair"),
    ("1 0:1", "bad_index"),
    ("1 2:1 2:1", "bad_index"),
    ("1 3:1 2:1", "bad_index"),
    ("1 1:1 2147483648:1", "bad_index"),
    ("1 99999999999999999999999:1", "bad_index"),
]

_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TEXT = pa.string()
_VECTOR = pa.list_(pa.float64())
_TIME = pa.timestamp("us", "UTC")
_EPOCH = datetime(2024, 3, 4, tzinfo=UTC)
_TRUE_WEIGHTS = np.array(
    [0.3, 1.0, -1.0, 0.5, 0, 0, 0.8, 0, 0, 0, 0, -0.4, 0, 0, 0, 0, 0]
)


def write_edge_case_tables(output_dir: Path) -> None:
    rng = np.random.default_rng(7)
    tables = {
        "dense_points": _make_points(rng, 420, repeats=True),
        "holdout_points": _make_points(rng, 150, repeats=False),
        "sparse_points": _make_sparse_points(rng),
        "libsvm_lines": _make_libsvm_lines(rng, binary=True),
        "libsvm_regression_lines": _make_libsvm_lines(rng, binary=False),
        "machine_readings": _make_readings(rng),
        "embeddings": _make_embeddings(rng),
        "scoring_requests": _make_requests(rng),
        "local_models": _make_local_models(rng),
        "stored_models": _make_stored_models(rng),
        "fit_requests": _make_fit_requests(),
        "shard_catalog": _make_table(
            [(-5, "süd"), (1, None), (999, "unused")], shard_id=_LONG, shard_name=_TEXT
        ),
        "sparse_weights": _make_table(
            [
                (0, None),
                (1, NAN),
                (2, -INF),
                (-1, 9.0),
                (1 << 20, 9.0),
                (1 << 32 | 3, 9.0),
            ]
            + [(index, rng.normal()) for index in range(4, 40, 2)],
            feature_index=_LONG,
            weight=_DOUBLE,
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            table.take(rng.permutation(len(table))), output_dir / f"{name}.parquet"
        )


def _make_table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    return pa.table(
        [list(column) for column in zip(*rows, strict=True)], pa.schema(columns)
    )


def _make_invalid_vectors(length: int) -> list[list | None]:
    prefix = [0.5] * (length - 1)
    return [
        None,
        [],
        prefix,
        prefix + [1.0, 1.0],
        *(prefix + [invalid_value] for invalid_value in (None, NAN, INF, -INF)),
    ]


def _make_points(rng: np.random.Generator, count: int, *, repeats: bool) -> pa.Table:
    """Generate dense points with skewed shards and some negative IDs.

    One shard has about 40% of the rows, one has a single row, and one has only invalid rows.
    """
    rows = []
    for row_id in range(-40, 3 * count - 40, 3):
        features = rng.normal(size=16).round(3) * (row_id % 50 != 0)
        signal = _TRUE_WEIGHTS @ np.append(1.0, features)
        shard_id = int(
            rng.choice([-5, 1, 2, 3, 1 << 40], p=[0.15, 0.4, 0.2, 0.05, 0.2])
        )
        observed_at = (
            None
            if row_id % 41 == 0
            else _EPOCH + timedelta(minutes=int(rng.integers(3 * 24 * 60)))
        )
        rows.append(
            (
                row_id,
                shard_id,
                observed_at,
                float(signal + rng.logistic() > 0),
                signal + rng.normal(),
                list(features),
            )
        )
    rows.append((10_000, 77, _EPOCH - timedelta(microseconds=1), 1.0, 0.5, [0.25] * 16))
    rows += [
        (10_100 + k, -9, _EPOCH, 1.0, 1.0, vector)
        for k, vector in enumerate(_make_invalid_vectors(16))
    ]
    rows += [
        (10_200 + k, 1, _EPOCH, label, 1.0, [0.1] * 16)
        for k, label in enumerate((None, NAN, -1.0, 0.5, 2.0))
    ]
    rows += [
        (10_300 + k, 2, _EPOCH, 0.0, response, [0.1] * 16)
        for k, response in enumerate((None, NAN, INF))
    ]
    rows.append((10_400, 2, None, None, None, None))
    if repeats:
        rows += rows[5:12] + rows[-4:] + [rows[30]] * 3
    columns = {
        "observed_at": _TIME,
        "label": _DOUBLE,
        "response": _DOUBLE,
        "features": _VECTOR,
    }
    return _make_table(rows, row_id=_LONG, shard_id=_LONG, **columns)


def _make_sparse_row(
    rng: np.random.Generator, num_features: int
) -> tuple[list[int], list[float], float]:
    """Return ``(indices, values, signal)`` for a row with a few frequent, informative features and a few rare ones."""
    indices = np.unique(
        np.append(
            rng.integers(12, size=4), rng.integers(num_features, size=rng.integers(4))
        )
    )
    values = rng.uniform(-1, 1, len(indices)).round(3)
    return (
        indices.tolist(),
        values.tolist(),
        float(values @ np.where(indices < 4, 3.0 - 2.0 * indices, 0.0)),
    )


def _make_sparse_points(rng: np.random.Generator) -> pa.Table:
    rows = []
    for row_id in range(160):
        indices, values, signal = _make_sparse_row(rng, 1 << 20)
        shard_id = int(rng.choice([4, 5, 6], p=[0.6, 0.3, 0.1]))
        rows.append(
            (
                row_id,
                shard_id,
                float(signal + rng.logistic() > 0),
                indices,
                [v / 2 for v in values],
            )
        )
    edge_case_vectors = [
        ([], []),
        ([0, (1 << 20) - 1], [0.0, 1.0]),
        *(
            (indices, [1.0, 1.0])
            for indices in (
                None,
                [2, 1],
                [1, 1],
                [-1, 1],
                [1, 1 << 20],
                [None, 1],
                [1, None],
            )
        ),
        *(
            ([1, 2], values)
            for values in (None, [1.0], [1.0, None], [NAN, 1.0], [1.0, -INF])
        ),
    ]
    rows += [(500 + k, 5, 1.0, *vector) for k, vector in enumerate(edge_case_vectors)]
    rows += [
        (600 + k, 4, label, [4], [1.0]) for k, label in enumerate((None, NAN, -1.0))
    ]
    rows.append((700, 1, 0.0, [], []))
    return _make_table(
        rows,
        row_id=_LONG,
        shard_id=_LONG,
        label=_DOUBLE,
        indices=pa.list_(_INT),
        vals=_VECTOR,
    )


def _make_libsvm_lines(rng: np.random.Generator, *, binary: bool) -> pa.Table:
    lines = []
    for _ in range(150):
        indices, values, signal = _make_sparse_row(rng, 300)
        label = (
            ("+1" if signal + rng.logistic() > 0 else "-1")
            if binary
            else f"{signal + rng.normal() / 4:.3f}"
        )
        pairs = " ".join(
            f"{index + 1}:{value}" for index, value in zip(indices, values, strict=True)
        )
        lines.append(
            (int(rng.choice([2, 3, 8], p=[0.6, 0.3, 0.1])), f"{label} {pairs}")
        )
    lines += (
        lines[:3]
        + [(3, text) for text, _ in EDGE_CASE_LINES]
        + [(1, "# no example here"), (1, "?"), (9, "1 5:1")]
    )
    return _make_table(
        [(2 * k, *line) for k, line in enumerate(lines)],
        line_id=_LONG,
        file_id=_LONG,
        line_text=_TEXT,
    )


def _make_readings(rng: np.random.Generator) -> pa.Table:
    """Generate machine readings in which pressure is a constant (zero-variance) feature."""
    rows = []
    for reading_id in range(80):
        temp = rng.normal(60, 9)
        speed = rng.integers(900, 3000)
        age = rng.integers(10**5)
        load = rng.integers(10**4)
        power = 0.2 * temp + 0.01 * speed + load / 300 + rng.normal()
        rows.append(
            (
                reading_id,
                temp,
                101.3,
                int(speed),
                int(age),
                Decimal(int(load)) / 100,
                power,
            )
        )
    valid_row = rows[0]
    rows += [(100 + k, *valid_row[1:k], None, *valid_row[k + 1 :]) for k in range(1, 7)]
    rows += [(200, NAN, *valid_row[2:]), (201, *valid_row[1:6], INF), valid_row]
    measurement_columns = {
        "speed_rpm": _INT,
        "age_hours": _LONG,
        "load_pct": pa.decimal128(5, 2),
        "power_kw": _DOUBLE,
    }
    return _make_table(
        rows,
        reading_id=_LONG,
        temp_c=pa.float32(),
        pressure_kpa=_DOUBLE,
        **measurement_columns,
    )


def _make_embeddings(rng: np.random.Generator) -> pa.Table:
    rows = [
        (k, list(rng.normal(size=64) / 8), (-1, 0, 7, None)[k % 4]) for k in range(40)
    ]
    rows += [
        (100 + k, vector, 99) for k, vector in enumerate(_make_invalid_vectors(64))
    ]
    return _make_table(rows, vec_id=_LONG, embedding=pa.list_(pa.float32()), label=_INT)


def _make_stored_models(rng: np.random.Generator) -> pa.Table:
    """Generate valid and invalid stored models.

    Valid edge cases include margins that overflow ``exp``, all-zero margins, and margins exactly at the hinge point.
    """
    kinds = (
        "logistic",
        "svm",
        "linear",
        "lasso",
        "ridge",
        "ridge",
        "SVM",
        " ridge",
        None,
    )
    models = [(kind, list(_TRUE_WEIGHTS + rng.normal(size=17) / 4)) for kind in kinds]
    models += [
        ("logistic", list(900 * _TRUE_WEIGHTS)),
        ("logistic", [0.0] * 17),
        ("svm", [1.0] + [0.0] * 16),
    ]
    models += list(
        zip(
            ("logistic", "svm", "ridge", "linear") * 2,
            _make_invalid_vectors(17),
            strict=True,
        )
    )
    rows = [(k, kind, k % 4, weights) for k, (kind, weights) in enumerate(models)]
    return _make_table(
        rows, model_id=_LONG, model_kind=_TEXT, revision=_LONG, weights=_VECTOR
    )


def _make_requests(rng: np.random.Generator) -> pa.Table:
    """Generate scoring requests in which a third of the rows are duplicates of one request."""
    rows = [
        (
            k,
            k % 22 if k % 13 else None,
            _EPOCH if k % 7 else None,
            list(rng.normal(size=16)),
        )
        for k in range(90)
    ]
    rows += [
        (100 + k, (0, 1, 2, 50)[k % 4], _EPOCH, vector)
        for k, vector in enumerate(_make_invalid_vectors(16))
    ]
    rows += rows[-3:] + [rows[1]] * 50
    return _make_table(
        rows, request_id=_LONG, model_id=_LONG, requested_at=_TIME, features=_VECTOR
    )


def _make_local_models(rng: np.random.Generator) -> pa.Table:
    rows = [
        (
            k,
            k % 2,
            1 + k % 3,
            min(k % 7, 2),
            list(rng.normal(size=17)),
            rng.random(),
            0.1,
        )
        for k in range(60)
    ]
    rows += [
        (100 + k, 0, 1, 9, vector, 1.0, 0.0)
        for k, vector in enumerate(_make_invalid_vectors(17))
    ]
    rows += [
        (200 + k, 0, 1, 0, [1.0] * 17, *pair)
        for k, pair in enumerate([(None, 0.0), (NAN, 0.0), (1.0, None)])
    ]
    rows += rows[:5] + [rows[0]] * 30
    key_columns = {
        "batch_id": _LONG,
        "run_id": _LONG,
        "iteration": _INT,
        "shard_id": _LONG,
    }
    return _make_table(
        rows, **key_columns, weights=_VECTOR, loss=_DOUBLE, penalty=_DOUBLE
    )


def _make_fit_requests() -> pa.Table:
    requests = [
        ("lasso", "minibatch", None, None, None, None, None),
        ("logistic", "local_sgd", 1.0, 3, 0.5, 2, None),
        ("svm", "tiny_batch", None, 2, 0.1, 2, 7),
        ("svm", "tiny_batch", None, 2, 0.1, 2, 7),
        ("ridge", "tiny_batch", 0.3, 3, 0.1, None, 1000),
        ("linear", "minibatch", 1e12, 16, None, None, None),
        ("ridge", "local_sgd", 1e300, 3, 1.0, 3, None),
        ("Logistic", "minibatch", 1.0, 1, None, None, None),
        (None, "minibatch", 1.0, 1, None, None, None),
        ("svm", None, 1.0, 1, None, None, None),
        ("svm", "newton", 1.0, 1, None, None, None),
        *(
            ("svm", "minibatch", step_size, 1, None, None, None)
            for step_size in (0.0, -1.0, NAN, INF)
        ),
        *(
            ("svm", "minibatch", 1.0, 1, reg_param, None, None)
            for reg_param in (-0.1, NAN, INF)
        ),
        ("svm", "minibatch", 1.0, 1001, None, None, None),
        ("svm", "minibatch", 1.0, 1, None, 0, None),
        ("svm", "minibatch", 1.0, 1, None, None, -20),
    ]
    request_columns = {"fit_id": _LONG, "model_kind": _TEXT, "optimizer": _TEXT}
    param_columns = {
        "step_size": _DOUBLE,
        "num_iterations": _INT,
        "reg_param": _DOUBLE,
        "local_iterations": _INT,
    }
    return _make_table(
        [(k, *request) for k, request in enumerate(requests)],
        **request_columns,
        **param_columns,
        tiny_batch_size=_INT,
    )
