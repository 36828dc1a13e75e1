"""Command-line interface for the three report jobs and the predefined queries."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ratecraft.errors import DataQualityError
from ratecraft.functions.scale import DEFAULT_SMOOTHING
from ratecraft.jobs import reporting
from ratecraft.operators.ordering import DEFAULT_K
from ratecraft.operators.statistics import DEFAULT_THRESHOLD
from ratecraft.plans.index import all_queries
from ratecraft.session import build_session
from ratecraft.sources.stores import publish

SHOWN_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:31}{query.purpose}")
        return

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ratecraft").setLevel(logging.INFO)
    try:
        args.run(build_session(dict(args.conf)), args).show(SHOWN_ROWS, truncate=60)
    except (AnalysisException, DataQualityError) as error:
        raise SystemExit(f"ratecraft: {error}") from error


def _run_statistics(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return reporting.report_statistics(
        spark,
        args.data,
        args.json,
        expected_lines=args.data_lines,
        rejects_path=args.rejects,
        strict=args.strict,
        threshold=args.threshold,
    )


def _run_evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return reporting.report_errors(
        spark,
        args.train,
        args.test,
        args.json,
        expected_train_lines=args.train_lines,
        expected_test_lines=args.test_lines,
        rejects_path=args.rejects,
        strict=args.strict,
        smoothing=args.smoothing,
        timed_runs=args.timed_runs,
    )


def _run_recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return reporting.report_recommendations(
        spark,
        args.data,
        args.personal,
        args.json,
        expected_rating_lines=args.data_lines,
        expected_personal_lines=args.personal_lines,
        rejects_path=args.rejects,
        strict=args.strict,
        k=args.top,
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = all_queries()[args.name].run(spark, args.data_dir)
    return publish(result, args.output) if args.output else result


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _add_input_arguments(
    parser: argparse.ArgumentParser, name: str, description: str
) -> None:
    parser.add_argument(f"--{name}", required=True, metavar="PATH", help=description)
    parser.add_argument(
        f"--{name}-lines", type=int, metavar="N", help="their expected line count"
    )


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting as KEY=VALUE",
    )
    report_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    report_parser.add_argument(
        "--json", metavar="FILE", help="write the report to this file"
    )
    report_parser.add_argument(
        "--rejects", metavar="FOLDER", help="store the rows that were set aside"
    )
    report_parser.add_argument(
        "--strict", action="store_true", help="stop on any bad or missing input"
    )

    parser = argparse.ArgumentParser(
        prog="ratecraft", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    stats_parser = subparsers.add_parser(
        "statistics", parents=[report_parser], help="describe the ratings"
    )
    _add_input_arguments(stats_parser, "data", "tab-separated rating files")
    stats_parser.add_argument("--threshold", type=float, default=DEFAULT_THRESHOLD)
    stats_parser.set_defaults(run=_run_statistics)

    eval_parser = subparsers.add_parser(
        "evaluate", parents=[report_parser], help="measure five predictors"
    )
    _add_input_arguments(eval_parser, "train", "tab-separated training files")
    _add_input_arguments(eval_parser, "test", "tab-separated test files")
    eval_parser.add_argument("--smoothing", type=float, default=DEFAULT_SMOOTHING)
    eval_parser.add_argument(
        "--timed-runs",
        type=int,
        default=0,
        metavar="N",
        help="report durations of N runs each",
    )
    eval_parser.set_defaults(run=_run_evaluate)

    recommend_parser = subparsers.add_parser(
        "recommend", parents=[report_parser], help="serve one new person"
    )
    _add_input_arguments(recommend_parser, "data", "tab-separated rating files")
    _add_input_arguments(
        recommend_parser, "personal", "files of the person's item,title[,rating] lines"
    )
    recommend_parser.add_argument("--top", type=int, default=DEFAULT_K, metavar="K")
    recommend_parser.set_defaults(run=_run_recommend)

    query_parser = subparsers.add_parser(
        "query", parents=[session_parser], help="run a ready-made query"
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of the input tables"
    )
    query_parser.add_argument(
        "--output", metavar="FOLDER", help="publish the whole result here"
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser
