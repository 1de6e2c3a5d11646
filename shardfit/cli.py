"""CLI for directories of LIBSVM files: ``python -m shardfit {benchmark,train,score,ingest} ...``."""

from __future__ import annotations

import argparse
import logging
import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from shardfit.model import LinearModel
from shardfit.session import start_session
from shardfit.sources.libsvm import libsvm_examples
from shardfit.sources.text_files import read_lines
from shardfit.storage import VersionedTable
from shardfit.training.fitting import DivergenceError, train
from shardfit.training.objectives import MODEL_KINDS
from shardfit.training.settings import OPTIMIZERS, SCHEDULES, Settings
from shardfit.workflows.comparison import run_benchmark
from shardfit.workflows.ingest import ingest_libsvm

_NUMERIC_SETTINGS = {
    "step_size": float,
    "iterations": int,
    "reg_param": float,
    "fraction": float,
    "local_steps": int,
    "batch_size": int,
    "tolerance": float,
    "seed": int,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("shardfit").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        args.run(args)
    except (ValueError, FileNotFoundError, DivergenceError, AnalysisException) as exc:
        parser.error(str(exc))


def _run_benchmark(args: argparse.Namespace) -> None:
    result = run_benchmark(
        start_session(args.master), args.folder, args.step_size, args.iterations
    )
    print(f"loaded in {result.load_seconds:.2f} s")
    result.fits.show(truncate=False)


def _run_train(args: argparse.Namespace) -> None:
    setting_names = [*_NUMERIC_SETTINGS, "optimizer", "schedule", "refresh_gradient"]
    settings = Settings.of(
        args.kind,
        **{name: getattr(args, name) for name in setting_names if name in args},
    )
    lines_df = read_lines(start_session(args.master), args.folder)
    model = train(libsvm_examples(lines_df, binary=settings.loss.binary), settings)
    model.save(args.model)
    print(
        f"trained on {model.summary.examples} examples; {model.summary.left_out} malformed lines left out"
    )
    model.history_table().show(settings.iterations, truncate=False)


def _run_score(args: argparse.Namespace) -> None:
    spark = start_session(args.master)
    model = LinearModel.load(spark, args.model)
    if not model.space.sparse:
        raise ValueError(
            "this model was trained on dense features and cannot score LIBSVM lines"
        )
    scored_df = model.score(
        libsvm_examples(read_lines(spark, args.folder), binary=False).usable()
    )
    output_df = scored_df.drop("features").withColumnsRenamed(
        {"shard_id": "file_id", "row_id": "line_id"}
    )
    print(
        f"scored {VersionedTable(spark, args.output).publish(output_df).count()} examples"
    )


def _run_ingest(args: argparse.Namespace) -> None:
    report_df = ingest_libsvm(start_session(args.master), args.folder, args.output)
    report_df.drop("file_id", "dimension").groupBy().sum().show()


def _positive_float(text: str) -> float:
    if not 0.0 < float(text) < math.inf:
        raise argparse.ArgumentTypeError(f"{text} is not a positive number")
    return float(text)


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not a positive count")
    return int(text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shardfit", description="Train and apply linear models on LIBSVM files."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of the Spark configuration"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log the loss of every iteration"
    )
    subparsers = parser.add_subparsers(required=True)
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "folder", help="folder of LIBSVM text files; each file is a shard"
    )

    benchmark_parser = subparsers.add_parser(
        "benchmark",
        parents=[input_parser],
        help="time three model kinds by each optimizer",
    )
    benchmark_parser.add_argument("step_size", type=_positive_float)
    benchmark_parser.add_argument(
        "iterations",
        type=_positive_int,
        help="of a local fit; the others get ten times as many",
    )
    benchmark_parser.set_defaults(run=_run_benchmark)

    train_parser = subparsers.add_parser(
        "train",
        parents=[input_parser],
        help="fit and save a model",
        argument_default=argparse.SUPPRESS,
    )
    train_parser.add_argument("kind", choices=MODEL_KINDS)
    train_parser.add_argument("model", help="folder to save the model to")
    train_parser.add_argument("--optimizer", choices=OPTIMIZERS)
    train_parser.add_argument("--schedule", choices=SCHEDULES)
    train_parser.add_argument("--refresh-gradient", action="store_true")
    for name, arg_type in _NUMERIC_SETTINGS.items():
        train_parser.add_argument(f"--{name.replace('_', '-')}", type=arg_type)
    train_parser.set_defaults(run=_run_train)

    score_parser = subparsers.add_parser(
        "score", parents=[input_parser], help="score the examples with a saved model"
    )
    score_parser.add_argument("model", help="folder of the saved model")
    score_parser.add_argument("output", help="folder of the table of scores")
    score_parser.set_defaults(run=_run_score)

    ingest_parser = subparsers.add_parser(
        "ingest", parents=[input_parser], help="load the files into Parquet tables"
    )
    ingest_parser.add_argument(
        "output", help="folder for the tables examples, quarantine and report"
    )
    ingest_parser.set_defaults(run=_run_ingest)
    return parser
