"""The command line. Master, memory and ``spark.checkpoint.dir`` come from spark-submit."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsieve.config import TrainingConfig
from cardsieve.features.preprocessor import Preprocessor
from cardsieve.features.reduction import fit_reducers, apply_reducer
from cardsieve.features.scaling import SCALINGS
from cardsieve.functions.scores import Weights
from cardsieve.plans import (
    csv_drop,
    detection,
    encoding,
    etl,
    monitoring,
    preparation,
    reports,
    scoring,
    training,
    weighting,
)
from cardsieve.session import tune_for_wide_rows
from cardsieve.sources.csv_files import read_scored_csv
from cardsieve.sources.model_store import load_weights
from cardsieve.sources.run_log import read_runs
from cardsieve.sources.splits import SPLIT_NAMES
from cardsieve.sources.tables import read_parquet, ensure_parallelism, write_table
from cardsieve.streaming import jobs, retraining

_BATCH_MODULES = (
    etl,
    csv_drop,
    encoding,
    preparation,
    detection,
    training,
    scoring,
    reports,
    weighting,
    monitoring,
)
_STREAMING_MODULES = (jobs, retraining)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the job modules that need nothing but a session and a data folder, by name."""
    found = {}
    for module in (*_BATCH_MODULES, *_STREAMING_MODULES):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            needed = [
                p.name
                for p in inspect.signature(function).parameters.values()
                if p.default is p.empty
            ]
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and needed == ["spark", "data_dir"]
            ):
                found[name] = function
    return found


def _load_config(args: Namespace) -> TrainingConfig:
    """The settings of ``--config``, overridden by those that have an option of their own."""
    options = {
        name: getattr(args, name, None)
        for name in ("label", "missing_level", "grid_step")
    }
    given = {name: value for name, value in options.items() if value is not None}
    return TrainingConfig().with_changes(getattr(args, "config", {}) | given)


def _show_runs(spark: SparkSession, work_dir: str) -> None:
    read_runs(spark, work_dir).orderBy(
        "run_id", "metric_name", ascending=[False, True]
    ).show(truncate=False)


def join(spark: SparkSession, args: Namespace) -> None:
    """Join the raw tables of a split into its interim table."""
    etl.build_interim(
        spark, args.data, args.work, args.split, args.max_rows, args.multi_line
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Write the cleaned table of a split, joining it first if need be."""
    etl.build_cleaned(
        spark, args.data, args.work, args.split, _load_config(args), args.max_rows
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the model on a labelled split, save it in WORK/model, and show the metrics of all runs."""
    training.train(
        spark, args.data, args.work, args.split, _load_config(args), args.max_rows
    )
    _show_runs(spark, args.work)


def train_table(spark: SparkSession, args: Namespace) -> None:
    """Like train, for any labelled Parquet table with a transaction_id."""
    training.train_table(read_parquet(spark, args.table), args.work, _load_config(args))
    _show_runs(spark, args.work)


def infer(spark: SparkSession, args: Namespace) -> None:
    """Score a Parquet table of joined rows, raw or cleaned, into OUT/NAME.csv."""
    scoring.infer(
        ensure_parallelism(read_parquet(spark, args.table)),
        args.model,
        args.out,
        args.name.removesuffix(".csv"),
    )


def reduce(spark: SparkSession, args: Namespace) -> None:
    """Add principal components to a Parquet table, into OUT/reduced.parquet. With --columns, fit them first."""
    rows = read_parquet(spark, args.table)
    if args.columns:
        fit_reducers(rows, args.columns, args.components, [args.scaling])[
            args.scaling
        ].save(spark, args.model)
    write_table(
        apply_reducer(rows, Preprocessor.load(spark, args.model)), args.out, "reduced"
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Write the precision curves, the precision table and the lift of a scored CSV to OUT."""
    weights = (
        Weights(*args.weights)
        if args.weights or not args.model
        else load_weights(spark, args.model)
    )
    rows = read_scored_csv(spark, args.scored_csv, args.multi_line)
    table = reports.write_dashboard(
        rows, weights if args.raw_weights else weights.normalised(), args.out
    )
    table.orderBy("top_pct", "detector").show()


def run(spark: SparkSession, args: Namespace) -> None:
    """Run any job by name, and write what it returns to WORK/results/JOB.parquet."""
    job = discover_jobs()[args.job]
    options = (
        {"work_dir": args.work}
        if "work_dir" in inspect.signature(job).parameters
        else {}
    )
    write_table(
        job(spark, args.data, **options), f"{args.work}/results", args.job
    ).show()


def _build_parser() -> ArgumentParser:
    folders = ArgumentParser(add_help=False)
    folders.add_argument("--data", required=True, help="folder of the input tables")
    folders.add_argument(
        "--work", required=True, help="folder for tables, models and checkpoints"
    )
    split = ArgumentParser(add_help=False)
    split.add_argument("--split", default="train", choices=SPLIT_NAMES)
    split.add_argument(
        "--max-rows",
        type=int,
        help="work on a subset, the lowest ids of each table, kept apart",
    )
    cleaning = ArgumentParser(add_help=False)
    cleaning.add_argument("--label", help=f"the label column ({TrainingConfig.label})")
    cleaning.add_argument(
        "--missing-level",
        help=f"the word for null text ({TrainingConfig.missing_level})",
    )
    fitting = ArgumentParser(add_help=False, parents=[cleaning])
    fitting.add_argument(
        "--grid-step",
        type=float,
        help=f"step of the weight grid ({TrainingConfig.grid_step})",
    )
    fitting.add_argument(
        "--config",
        type=json.loads,
        default={},
        help='JSON such as {"forest": {"n_trees": 100}}',
    )
    csv = ArgumentParser(add_help=False)
    csv.add_argument(
        "--multi-line",
        action="store_true",
        help="allow line breaks in CSV fields; files are not split",
    )
    output = ArgumentParser(add_help=False)
    output.add_argument("--out", required=True, help="folder to write to")

    parser = ArgumentParser(
        prog="cardsieve", description="Unsupervised fraud detection for card payments."
    )
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable[[SparkSession, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        arguments = commands.add_parser(
            action.__name__.replace("_", "-"), parents=parents, help=action.__doc__
        )
        arguments.set_defaults(action=action)
        return arguments

    command(join, folders, split, csv)
    command(clean, folders, split, cleaning)
    command(train, folders, split, fitting)

    arguments = command(train_table, fitting)
    arguments.add_argument("table")
    arguments.add_argument(
        "--work",
        required=True,
        help="folder for the cleaned table, the model and the metrics",
    )

    arguments = command(infer, output)
    arguments.add_argument("table")
    arguments.add_argument("--model", required=True, help="folder of the saved model")
    arguments.add_argument(
        "--name", default="scored", help="name of the scored CSV (%(default)s)"
    )

    arguments = command(reduce, output)
    arguments.add_argument("table")
    arguments.add_argument(
        "--model",
        required=True,
        help="folder of the saved medians, scaler and projection",
    )
    arguments.add_argument("--columns", nargs="+")
    arguments.add_argument("--components", type=int, default=8)
    arguments.add_argument("--scaling", choices=SCALINGS, default=SCALINGS[0])

    arguments = command(report, output, csv)
    arguments.add_argument("scored_csv")
    arguments.add_argument("--model", help="use the weights saved in this folder")
    arguments.add_argument(
        "--weights", type=float, nargs=3, default=(), metavar=("ISO", "AE", "GMM")
    )
    arguments.add_argument(
        "--raw-weights",
        action="store_true",
        help="do not scale the weights to sum to 1",
    )

    command(run, folders).add_argument(
        "job", choices=sorted(discover_jobs()), metavar="JOB", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("cardsieve").getOrCreate()
    tune_for_wide_rows(spark)
    args.action(spark, args)
