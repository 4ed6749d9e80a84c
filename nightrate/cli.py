"""The command line: list the jobs, run one by name, train from a cleansed table, or run the whole study."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from nightrate.catalog import get_all_jobs
from nightrate.ml.trees import Boosting
from nightrate.plans.ingest.exports import load_exports, load_exports_by_header
from nightrate.plans.modeling.stored_table import train_price_models
from nightrate.plans.modeling.study import run_price_study
from nightrate.session import build_session
from nightrate.sources.storage import output_folder

_BOOSTING_OPTIONS = {"rounds": int, "learning_rate": float, "max_depth": int}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job_func in get_all_jobs().items():
            print(f"{name:38}{inspect.getdoc(job_func).splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("nightrate").setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.command == "study":
        loader = load_exports_by_header if args.by_header else load_exports
        result = run_price_study(
            spark, args.exports, args.output, loader, _resolve_boosting_params(args)
        )
    elif args.command == "train":
        result = train_price_models(
            spark, args.table, args.output, {"boosted": _resolve_boosting_params(args)}
        )
    else:
        result = _run_job(spark, args)
    result.show(truncate=40)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    name, output_dir = args.job, args.output
    job_func = get_all_jobs()[name]
    parameters = inspect.signature(job_func).parameters
    options = {"output_dir": output_dir, "every": args.every, "models_dir": args.models}
    if "boosting" in parameters:
        options["boosting"] = _resolve_boosting_params(
            args, parameters["boosting"].default
        )
    result = job_func(
        spark,
        args.data,
        **{option: options[option] for option in options.keys() & parameters},
    )
    return (
        output_folder(spark, output_dir).child("results").write_table(name, result)
        if output_dir
        else result
    )


def _resolve_boosting_params(
    args: argparse.Namespace, defaults: Boosting = Boosting()
) -> Boosting:
    overrides = {name: getattr(args, name) for name in _BOOSTING_OPTIONS}
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nightrate", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser(
        "run", help="run one job and show the start of its result"
    )
    run.add_argument(
        "job",
        choices=get_all_jobs(),
        metavar="JOB",
        help="a name from 'nightrate list'",
    )
    run.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    run.add_argument(
        "--output",
        help="where to keep tables, models and reports, and the result in results/JOB",
    )
    run.add_argument(
        "--every",
        help="keep a job on the scrape feed running at this interval, like '10 seconds'",
    )
    run.add_argument(
        "--models",
        help="a folder of saved models for a report to use instead of training its own",
    )

    study = subparsers.add_parser(
        "study", help="go from CSV exports to two evaluated price models"
    )
    study.add_argument(
        "--exports", required=True, help="the folder that holds the CSV files"
    )
    study.add_argument(
        "--output",
        required=True,
        help="where to keep the cleansed table, models and reports",
    )
    study.add_argument(
        "--by-header",
        action="store_true",
        help="choose columns by name instead of by position",
    )

    train = subparsers.add_parser(
        "train", help="train and evaluate both price models from a cleansed table"
    )
    train.add_argument(
        "--table", required=True, help="the location of the cleansed table"
    )
    train.add_argument(
        "--output",
        required=True,
        help="where to keep the models, predictions and reports",
    )

    for subparser in (run, study, train):
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        for name, arg_type in _BOOSTING_OPTIONS.items():
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=arg_type,
                help="a setting of the boosted model",
            )
    return parser
