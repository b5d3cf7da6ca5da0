"""Command-line interface: run `python -m payvigil`, or `spark-submit payvigil/__main__.py` on a cluster."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from payvigil.errors import InputError
from payvigil.features.profile import EMAIL_PROVIDERS
from payvigil.jobs.backtest import run_backtest
from payvigil.jobs.dataset import Dataset
from payvigil.jobs.ingest import import_report
from payvigil.jobs.outputs import publish_table
from payvigil.jobs.promotion import run_champion_challenger
from payvigil.jobs.scoring import score_dataset
from payvigil.jobs.training import TrainingRun
from payvigil.models.boosters import FULL_EFFORT, Effort
from payvigil.plans import (
    behaviour,
    learning,
    live,
    loading,
    population,
    scores,
    screening,
)
from payvigil.session import session_builder
from payvigil.sources import files
from payvigil.sources.stored import StoredTable

_MAX_DISPLAY_ROWS = 50


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the `plans` modules, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            population,
            behaviour,
            screening,
            scores,
            learning,
            live,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_dataset(spark: SparkSession, options: argparse.Namespace) -> Dataset:
    return Dataset(
        spark, options.input, options.output, options.providers, options.fold_seed
    )


def _build_training_limits(options: argparse.Namespace) -> Effort:
    return Effort(options.max_rounds, options.max_depth)


def _show_table(title: str, df: DataFrame) -> None:
    print(title)
    df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _show_prediction_summary(spark: SparkSession, output_dir: str) -> None:
    predictions_dir = StoredTable(spark, files.join(output_dir, "verdicts")).latest()
    _show_table(
        f"verdicts are in {predictions_dir}",
        StoredTable(spark, files.join(output_dir, "verdict_summary")).read(),
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    run = TrainingRun(_build_dataset(spark, options), _build_training_limits(options))
    for name, report in run.write_reports(options.ablation).items():
        _show_table(
            name, report.filter("chosen") if name == "two_stage_policy" else report
        )
    run.write_verdicts()
    _show_prediction_summary(spark, options.output)


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    promotion = run_champion_challenger(
        _build_dataset(spark, options), _build_training_limits(options)
    )
    _show_table("comparison", promotion.comparison)
    _show_table("promoted version", promotion.report)
    _show_table(
        "versions", StoredTable(spark, files.join(options.output, "versions")).read()
    )
    _show_prediction_summary(spark, options.output)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    scored_df = score_dataset(spark, options.input, options.output, options.models)
    _show_table("scores", scored_df)
    if "score" in scored_df.columns:
        _show_prediction_summary(spark, options.output)


def _backtest(spark: SparkSession, options: argparse.Namespace) -> None:
    _show_table(
        "metrics",
        run_backtest(
            _build_dataset(spark, options), options.cut, _build_training_limits(options)
        ).metrics,
    )


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    _show_table("columns", import_report(spark, options.input, options.output))
    for name in ("users_by_file", "attempts_by_file"):
        _show_table(name, StoredTable(spark, files.join(options.output, name)).read())


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    accepts_output = "output" in inspect.signature(query).parameters
    result_df = (
        query(spark, options.input, output=options.output)
        if accepts_output
        else query(spark, options.input)
    )
    _show_table(
        options.name,
        (
            publish_table(result_df, options.output, options.name)
            if options.output
            else result_df
        ),
    )


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "input",
        help="folder with users.parquet and attempts.parquet, or with the CSV files",
    )
    io_parser.add_argument(
        "output",
        help="folder for stages, reports and verdicts; a rerun reuses what is there",
    )

    dataset_parser = argparse.ArgumentParser(add_help=False, parents=[io_parser])
    dataset_parser.add_argument(
        "--providers",
        nargs="+",
        default=EMAIL_PROVIDERS,
        help="email domains with their own code",
    )
    dataset_parser.add_argument(
        "--fold-seed",
        type=int,
        help="shuffle the folds with this seed rather than deal them by id",
    )

    limits_parser = argparse.ArgumentParser(add_help=False)
    limits_parser.add_argument(
        "--max-rounds",
        type=int,
        default=FULL_EFFORT.max_rounds,
        help="most trees per model",
    )
    limits_parser.add_argument(
        "--max-depth",
        type=int,
        default=FULL_EFFORT.max_depth,
        help="greatest depth of a tree",
    )

    parser = argparse.ArgumentParser(
        prog="payvigil", description="Payment-risk analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    train_parser = subparsers.add_parser(
        "train",
        parents=[dataset_parser, limits_parser],
        help="train, report and write verdicts",
    )
    train_parser.add_argument(
        "--ablation",
        action="store_true",
        help="also retrain without each block of newer features",
    )
    train_parser.set_defaults(run=_train)
    compare_parser = subparsers.add_parser(
        "compare",
        parents=[dataset_parser, limits_parser],
        help="train both versions and use the winner",
    )
    compare_parser.set_defaults(run=_compare)
    backtest_parser = subparsers.add_parser(
        "backtest",
        parents=[dataset_parser, limits_parser],
        help="train on the past, test on later users",
    )
    backtest_parser.add_argument(
        "--cut",
        required=True,
        type=datetime.fromisoformat,
        help="a date or time; UTC by default",
    )
    backtest_parser.set_defaults(run=_backtest)
    import_parser = subparsers.add_parser(
        "import", parents=[io_parser], help="load headed CSV files into typed tables"
    )
    import_parser.set_defaults(run=_import)
    score_parser = subparsers.add_parser(
        "score", parents=[io_parser], help="write verdicts from stored models"
    )
    score_parser.add_argument(
        "--models",
        required=True,
        help="a version's folder from training, such as OUTPUT/challenger",
    )
    score_parser.set_defaults(run=_score)
    query_parser = subparsers.add_parser("query", help="run one named query")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("input", help="folder with the input tables")
    query_parser.add_argument(
        "output", nargs="?", help="folder for the result and the job's state"
    )
    query_parser.set_defaults(run=_query)
    subparsers.add_parser("list", help="name and describe the queries")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        options.run(spark or session_builder().getOrCreate(), options)
    except (InputError, FileNotFoundError) as error:
        print(f"payvigil: {error}", file=sys.stderr)
        return 1
    return 0
