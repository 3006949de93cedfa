"""The command line: list the queries, run one, or run the whole study on a text archive."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.model_studies import DEFAULT_STUDY, StudySettings
from starsift.jobs.study import run_study
from starsift.queries import (
    bias,
    factors,
    ingest,
    profiles,
    similarity,
    splits,
    studies,
    updates,
)
from starsift.queries.folders import claim_output_folder
from starsift.session import build_session, local_session


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            studies,
            ingest,
            splits,
            profiles,
            similarity,
            bias,
            factors,
            updates,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in available_queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return
    spark = spark or (local_session(args.cores) if args.cores else build_session())
    if args.command == "study":
        settings = StudySettings(
            test_fraction=args.test_fraction,
            goal=args.goal,
            learning_rates=tuple(args.learning_rates),
        )
        result = run_study(spark, args.input, args.output, settings)
    else:
        result = _run_query(spark, args.query, args.data, args.output)
    result.show(args.show, truncate=40)


def _run_query(
    spark: SparkSession, name: str, data_dir: str, out_dir: str | None
) -> DataFrame:
    query = available_queries()[name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    result = (
        query(spark, data_dir, out_dir) if accepts_out_dir else query(spark, data_dir)
    )
    if out_dir is None:
        return result
    results_folder = claim_output_folder(
        spark, name, data_dir, f"{out_dir}/results/{name}"
    )
    return results_folder.table(f"run-{len(results_folder.names()) + 1:04d}", result)


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--cores", type=int, help="run here, on so many cores with 1 GB each"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print"
    )

    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one query on a data folder"
    )
    run_parser.add_argument("query", choices=available_queries(), metavar="query")
    run_parser.add_argument("--data", required=True, help="folder of Parquet tables")
    run_parser.add_argument(
        "--output", help="folder for the query's tables, models and result"
    )

    study_parser = subparsers.add_parser(
        "study", parents=[common_parser], help="run or resume the whole study"
    )
    study_parser.add_argument(
        "--input", required=True, help="folder with ratings* and movies* text files"
    )
    study_parser.add_argument("--output", required=True, help="folder for all results")
    study_parser.add_argument(
        "--test-fraction", type=float, default=DEFAULT_STUDY.test_fraction
    )
    study_parser.add_argument(
        "--goal", type=float, default=DEFAULT_STUDY.goal, help="error to beat"
    )
    study_parser.add_argument(
        "--learning-rates",
        type=float,
        nargs="+",
        default=(),
        help="train factors by gradient descent, tuned over these rates, such as 0.01 0.1",
    )
    return parser
