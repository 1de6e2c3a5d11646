"""Tests for LIBSVM parsing, reading and ingestion, and for the CLI."""

from __future__ import annotations

import gzip
import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

from shardfit import (
    FeatureSpace,
    LinearModel,
    Settings,
    labeled,
    libsvm_examples,
    train,
)
from shardfit.cli import main
from shardfit.operators.lookups import small_table
from shardfit.plans import libsvm as jobs
from shardfit.sources.libsvm import filter_valid_lines, parse_lines
from shardfit.sources.text_files import read_lines, write_lines
from shardfit.storage import VersionedTable, get_checkpoint_dir
from shardfit.workflows.comparison import run_benchmark
from shardfit.workflows.ingest import export_libsvm, ingest_libsvm
from tests.support import stored
from tests.support.brute_force import (
    MODEL_KINDS,
    ReferenceGradientDescent,
    parse_libsvm_line,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import EXPECTED
from tests.support.frames import get_physical_plan
from tests.support.odd_tables import EDGE_CASE_LINES


@pytest.fixture(scope="module")
def text_folder(tmp_path_factory, odd_dir):
    """Write the edge-case LIBSVM lines to one text file per ``file_id`` and return the directory."""
    text_dir = tmp_path_factory.mktemp("text")
    for row in sorted(
        stored.table(odd_dir, "libsvm_lines"), key=lambda row: row["line_id"]
    ):
        with open(
            text_dir / f"{row['file_id']}.txt", "a", encoding="utf-8", newline=""
        ) as file:
            file.write(f"{row['line_text'] or ''}\n")
    return str(text_dir)


def assert_parsing_matches_brute_force(spark, lines):
    parsed_rows = parse_lines(
        small_table(spark, [(line,) for line in lines], "line_text string")
    ).collect()
    assert len(parsed_rows) == len(lines)
    for row in parsed_rows:
        vector = (
            None
            if row.indices is None
            else dict(zip(row.indices, row.vals, strict=True))
        )
        assert (row.verdict, row.raw_label, vector) == parse_libsvm_line(
            row.line_text
        ), repr(row.line_text)


@pytest.mark.parametrize("ansi", [True, False])
def test_edge_case_lines_have_expected_parse_status(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert [parse_libsvm_line(line)[0] for line, _ in EDGE_CASE_LINES] == [
        status for _, status in EDGE_CASE_LINES
    ]
    assert_parsing_matches_brute_force(spark, [line for line, _ in EDGE_CASE_LINES])


def test_parser_matches_reference_on_fuzzed_lines(spark):
    # The corruption is synthetic, generated for this test.
    rng, lines = random.Random(5), []
    for _ in range(4000):
        characters = list("-1.5e1 3:.25 14:2. 150:-1E-2")
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(characters))
            characters[pos : pos + rng.randint(0, 2)] = rng.choices(
                "0019  ::.+-eE#\t\r\n\x00x", k=rng.randint(0, 2)
            )
        lines.append("".join(characters))
    assert len({parse_libsvm_line(line)[0] for line in lines}) == 5
    assert_parsing_matches_brute_force(spark, lines)


def test_very_long_line_is_fully_validated(spark):
    line = "1 " + " ".join(f"{index}:0.5" for index in range(1, 100_001))
    assert_parsing_matches_brute_force(spark, [line, f"{line} 7:1", f"{line} 100001:"])


def test_parser_matches_spark_libsvm_reader_on_valid_input(spark, tmp_path):
    (tmp_path / "train.libsvm").write_text("# comment\n+1 1:0.5 3:2\n\n-1 2:1.5\n0")
    expected = (
        spark.read.format("libsvm")
        .option("numFeatures", 3)
        .load(str(tmp_path))
        .collect()
    )
    actual_df = filter_valid_lines(
        parse_lines(read_lines(spark, str(tmp_path)))
    ).select("raw_label", "indices", "vals")
    assert_same_rows(
        actual_df,
        [
            (row.label, row.features.indices.tolist(), row.features.values.tolist())
            for row in expected
        ],
    )


def test_scan_stays_in_the_jvm_without_a_shuffle(spark, odd_dir):
    plan = get_physical_plan(jobs.libsvm_scan(spark, odd_dir))
    assert "Exchange" not in plan and "Python" not in plan and "Arrow" not in plan


def test_lines_are_numbered_across_splits_part_files_and_compression(
    spark, configure, tmp_path
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 256, "spark.sql.files.openCostInBytes": 1}
    )
    lines = [f"{number}\n" for number in range(1, 401)]
    (tmp_path / "file_id=-4").mkdir()
    (tmp_path / "file_id=-4" / "part-0").write_text("".join(lines[:150]))
    (tmp_path / "file_id=-4" / "part-1").write_text("".join(lines[150:]))
    (tmp_path / "7.txt.gz").write_bytes(gzip.compress("".join(lines[:300]).encode()))
    (tmp_path / "first one.txt").write_text("".join(lines[:3]))
    (tmp_path / "second.txt").write_text("".join(lines[:5]))

    lines_df = read_lines(spark, str(tmp_path))
    # Input splits also change like this when the cluster gains or loses executors.
    configure({"spark.sql.files.maxPartitionBytes": 300})
    rows = lines_df.collect()
    assert all(row.line_id == int(row.line_text) for row in rows)
    line_counts = Counter(row.file_id for row in rows)
    assert (line_counts[-4], line_counts[7], sorted(line_counts.values())) == (
        400,
        300,
        [3, 5, 300, 400],
    )


def test_file_ids_are_unique_and_independent_of_base_path(spark, tmp_path):
    reports = []
    for input_dir in (tmp_path / "here (1)", tmp_path / "thère 50%"):
        for num_lines, name in enumerate(
            ["7.txt", "a/1.txt", "b/1.txt", "2024.01.svm", "2024.02.svm"]
        ):
            (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (input_dir / name).write_text("1 1:1\n" * num_lines)
        report_df = ingest_libsvm(spark, str(input_dir), f"{tmp_path}/out")
        reports.append({row.examples: row.file_id for row in report_df.collect()})
    assert (
        reports[0] == reports[1]
        and sorted(reports[0]) == [0, 1, 2, 3, 4]
        and reports[0][0] == 7
    )
    examples = libsvm_examples(read_lines(spark, str(input_dir)), binary=True)
    assert (
        train(examples, Settings(optimizer="local_sgd", iterations=1)).summary.shards
        == 4
    )


def test_scan_does_not_copy_input_to_checkpoint_dir(spark, tmp_path):
    rng = random.Random(1)
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    (tmp_path / "1.txt").write_text(
        "".join(f"1 1:{rng.random()}\n" for _ in range(10_000))
    )
    existing_paths = set(checkpoint_dir.rglob("*"))
    assert jobs.libsvm_scan(spark, "unused", str(tmp_path)).count() == 10_000
    assert (
        sum(
            path.stat().st_size
            for path in set(checkpoint_dir.rglob("*")) - existing_paths
            if path.is_file()
        )
        < 5000
    )


def test_export_preserves_precision_and_is_idempotent(spark, tmp_path):
    values = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -0.0, 1e23, 2e-3]
    full = (list(range(6)), values)
    empty = ([], [])
    vector_type = "struct<indices array<int>, vals array<double>>"
    rows = [
        (9, -1, 0.25, full),
        (3, -1, -1.0, empty),
        (4, None, 1.0, empty),
        (5, 2, None, None),
    ]
    df = small_table(
        spark, rows, f"row_id long, shard_id long, label double, x {vector_type}"
    )
    examples = labeled(df, FeatureSpace(6, sparse=True), binary=False, features="x")
    assert [export_libsvm(examples, str(tmp_path)) for _ in range(2)] == [2, 2]
    exported_df = jobs.libsvm_scan(spark, "unused", str(tmp_path)).select(
        "file_id", "line_id", "raw_label", "vals"
    )
    assert sorted(map(tuple, exported_df.collect())) == [
        (-1, 1, -1.0, []),
        (-1, 2, 0.25, values),
    ]


def test_part_files_are_read_in_natural_sort_order(spark, tmp_path):
    part_files = {
        1: [
            "part-00009-b-c000",
            "part-99999-b-c999.txt",
            "part-99999-b-c1000.txt",
            "part-100000-a-c000.txt",
        ],
        2: ["piece 2", "piece 003", "piece 10", "piece 10+1"],
        3: ["xaa", "xab", "xba"],
    }
    for file_id, names in part_files.items():
        (tmp_path / f"file_id={file_id}").mkdir()
        for index, name in enumerate(names):
            (tmp_path / f"file_id={file_id}" / name).write_text(
                f"{2 * index + 1}\n{2 * index + 2}\n"
            )
    expected = [
        (k, file_id, str(k))
        for file_id, names in part_files.items()
        for k in range(1, 2 * len(names) + 1)
    ]
    assert_same_rows(read_lines(spark, str(tmp_path)).drop("path"), expected)


def test_only_large_files_are_written_in_multiple_parts(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    columns = (
        "-id AS line_id",
        "if(id < 600, 0, id % 3 + 1) AS file_id",
        "string(id) AS line_text",
    )
    lines_df = spark.range(900).selectExpr(*columns)
    write_lines(lines_df, str(tmp_path), part_characters=500)
    part_counts = Counter(path.parent.name for path in tmp_path.rglob("part-*"))
    assert part_counts.pop("file_id=0") > 1 and set(part_counts.values()) == {1}
    large_file_df = (
        read_lines(spark, str(tmp_path))
        .where("file_id = 0")
        .select("line_id", "line_text")
    )
    assert_same_rows(large_file_df, [(600 - k, str(k)) for k in range(600)])


def test_training_from_files_matches_training_from_table(spark, odd_dir, text_folder):
    weights_df = jobs.svm_tiny_batch(spark, "unused", folder=text_folder)
    assert_same_rows(weights_df, EXPECTED[jobs.svm_tiny_batch](odd_dir))


def test_ingest_is_complete_and_idempotent(spark, odd_dir, text_folder, tmp_path):
    ingest_libsvm(spark, text_folder, str(tmp_path))
    assert_same_rows(
        ingest_libsvm(spark, text_folder, str(tmp_path)),
        stored.build_line_report(odd_dir),
    )

    examples = (
        VersionedTable(spark, f"{tmp_path}/examples")
        .read()
        .orderBy("file_id", "line_id")
        .collect()
    )
    expected = [
        (file_id, y, x)
        for _, file_id, y, x in stored.lines(odd_dir, binary=True).examples
    ]
    assert [
        (row.file_id, row.label, dict(zip(row.indices, row.vals, strict=True)))
        for row in examples
    ] == expected

    rows = stored.table(odd_dir, "libsvm_lines")
    lines = [
        (row["file_id"], row["line_text"], parse_libsvm_line(row["line_text"])[0])
        for row in rows
    ]
    quarantine_df = (
        VersionedTable(spark, f"{tmp_path}/quarantine")
        .read()
        .select("file_id", "line_text", "reason")
    )
    assert_same_rows(
        quarantine_df, [line for line in lines if line[2].startswith("bad")]
    )


def test_benchmark_reports_loss_and_duration_per_fit(spark, odd_dir, text_folder):
    result = run_benchmark(spark, text_folder, step_size=0.5, iterations=1)
    data = stored.lines(odd_dir, binary=True)
    rows = collect_rows(result.fits)
    assert result.load_seconds > 0 and len({row[:2] for row in rows}) == len(rows) == 10
    for kind, name, iterations, reg_param, num_examples, mean_loss, seconds in rows:
        optimizer = name.replace("full_batch", "minibatch")
        assert iterations == (10 if optimizer == "minibatch" else 1)
        assert reg_param == (name == "full_batch" and kind != "logistic")
        settings = {
            "optimizer": optimizer,
            "step_size": 0.5,
            "iterations": iterations,
            "reg_param": reg_param,
        }
        reference_fit = ReferenceGradientDescent(data, **MODEL_KINDS[kind], **settings)
        assert (num_examples, mean_loss) == (
            len(data),
            pytest.approx(reference_fit.mean_loss()),
        ) and seconds > 0


def test_cli_trains_scores_and_ingests(spark, odd_dir, text_folder, tmp_path, capsys):
    data = stored.lines(odd_dir, binary=True)
    model_dir = f"{tmp_path}/model"
    main(
        [
            "train",
            text_folder,
            "svm",
            model_dir,
            "--optimizer=local_sgd",
            "--iterations=2",
            "--local-steps=2",
        ]
    )
    expected = ReferenceGradientDescent(
        data, **MODEL_KINDS["svm"], optimizer="local_sgd", iterations=2, local_steps=2
    )
    assert_same_rows(
        LinearModel.load(spark, model_dir).weight_table(), expected.weight_rows()
    )

    main(["score", text_folder, model_dir, f"{tmp_path}/scores"])
    scores_df = (
        VersionedTable(spark, f"{tmp_path}/scores").read().orderBy("file_id", "line_id")
    )
    assert [row.margin for row in scores_df.collect()] == pytest.approx(
        data.margins(expected.w)
    )

    main(["ingest", text_folder, f"{tmp_path}/tables"])
    assert VersionedTable(spark, f"{tmp_path}/tables/examples").read().count() == len(
        data
    )
    assert f"trained on {len(data)} examples" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "benchmark in",
        "benchmark in 0 3",
        "benchmark in 1 x",
        "train in svm out --fraction=2",
        "benchmark /missing 1 1",
    ],
)
def test_cli_prints_usage_on_invalid_arguments(spark, capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2
    assert "usage: shardfit" in capsys.readouterr().err
